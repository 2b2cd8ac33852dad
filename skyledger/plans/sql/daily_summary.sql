WITH readings AS (
    SELECT *, false AS is_new FROM ({{facts}})
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM ({{staged}})
)
SELECT date, country_code, count(*) AS readings,
       avg(temp_celsius) AS avg_temp, min(temp_celsius) AS min_temp, max(temp_celsius) AS max_temp,
       count(*) FILTER (is_raining) AS rainy_readings,
       count(*) FILTER (is_new) AS new_readings
FROM ({{enriched}})
WHERE date IS NOT NULL
GROUP BY date, country_code
