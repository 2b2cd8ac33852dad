SELECT city_id, id, city_name, dt_datetime, temp_celsius, humidity_percent, wind_speed_mps, weather_main,
       count(*) OVER (PARTITION BY city_id) AS readings
FROM weather_fact
WHERE dt_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY dt_datetime DESC, id DESC) = 1
