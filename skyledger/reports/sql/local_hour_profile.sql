SELECT country_code, hour(dt_datetime + to_seconds(timezone_offset_sec))::INT AS local_hour,
       count(*) AS observations, avg(temp_celsius) AS avg_temp, avg(humidity_percent) AS avg_humidity,
       100 * count(*) FILTER (is_raining) / count(*) AS rain_percent
FROM ({{observations}})
WHERE timezone_offset_sec IS NOT NULL
GROUP BY country_code, local_hour
