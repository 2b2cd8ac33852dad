SELECT 'map' AS chart, id, city_name, latitude, longitude, temp_celsius, humidity_percent,
       NULL::DOUBLE AS wind_speed_mps, NULL::DOUBLE AS cloudiness_percent, weather_main
FROM weather_fact
UNION ALL BY NAME
SELECT 'humidity_wind' AS chart, id, city_name, temp_celsius, humidity_percent, wind_speed_mps, cloudiness_percent,
       weather_main
FROM weather_fact
UNION ALL BY NAME
SELECT 'temp_humidity' AS chart, id, temp_celsius, humidity_percent, wind_speed_mps
FROM weather_fact
