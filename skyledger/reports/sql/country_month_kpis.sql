SELECT ['country_month', 'country', NULL, 'all'][grouping(country_code, month_start) + 1] AS level,
       country_code, month_start, count(*) AS readings, count(DISTINCT city_name) AS total_cities,
       avg(temp_celsius) AS avg_temperature, min(temp_celsius) AS min_temperature, max(temp_celsius) AS max_temperature,
       count(*) FILTER (is_raining) AS rainy_readings
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM ({{enriched_facts}}) WHERE date IS NOT NULL)
GROUP BY ROLLUP (country_code, month_start)
HAVING count(*) > 0
