-- The readings that get an estimate, and the part that each plays.
SELECT id,
       CASE WHEN feels_like_celsius IS NULL THEN 'fill' WHEN dt_datetime < '2024-03-01' THEN 'train'
            ELSE 'test' END AS role,
       feels_like_celsius
FROM ({{facts}})
WHERE temp_celsius IS NOT NULL AND humidity_percent IS NOT NULL AND wind_speed_mps IS NOT NULL
