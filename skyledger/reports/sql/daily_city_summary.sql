SELECT city_id, (dt_datetime + to_seconds(coalesce(timezone_offset_sec, 0)))::DATE AS local_date,
       count(*) AS observations,
       min(temp_celsius) AS min_temp, max(temp_celsius) AS max_temp, avg(temp_celsius) AS avg_temp,
       avg(humidity_percent) AS avg_humidity, max(wind_speed_mps) AS max_wind,
       count(*) FILTER (is_raining) AS rainy_observations
FROM ({{observations}})
GROUP BY city_id, local_date
