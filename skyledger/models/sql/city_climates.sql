SELECT city_id, avg(temp_celsius) AS avg_temp, avg(humidity_percent) AS avg_humidity, avg(wind_speed_mps) AS avg_wind
FROM ({{facts}})
GROUP BY city_id
HAVING avg_temp IS NOT NULL AND avg_humidity IS NOT NULL AND avg_wind IS NOT NULL
