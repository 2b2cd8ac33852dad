WITH hot AS (
    SELECT *, date - dense_rank() OVER (PARTITION BY city_id ORDER BY date)::INT AS streak
    FROM ({{enriched_facts}})
    WHERE temp_celsius >= 30 AND date IS NOT NULL
)
SELECT city_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date)::INT AS days, max(temp_celsius) AS peak_temp
FROM hot
GROUP BY city_id, streak
HAVING days >= 3
