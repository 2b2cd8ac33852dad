SELECT date_trunc('hour', dt_datetime) AS hour_start, country_code, count(*) AS readings,
       avg(temp_celsius) AS avg_temp, max(wind_speed_mps) AS max_wind, count(*) FILTER (is_raining) AS rainy_readings
FROM ({{enriched_facts}})
WHERE dt_datetime IS NOT NULL
GROUP BY hour_start, country_code
