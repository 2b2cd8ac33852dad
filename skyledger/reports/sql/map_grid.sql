WITH placed AS (
    SELECT *, floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
           count(weather_main) OVER (PARTITION BY cell_lat, cell_lon, weather_main) AS frequency
    FROM ({{facts}})
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT cell_lat, cell_lon, count(*) AS readings, count(DISTINCT city_id) AS cities,
       avg(temp_celsius) AS avg_temp, avg(humidity_percent) AS avg_humidity,
       first(weather_main ORDER BY frequency DESC, weather_main) AS main_condition
FROM placed
GROUP BY cell_lat, cell_lon
