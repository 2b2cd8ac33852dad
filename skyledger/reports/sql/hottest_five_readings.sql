SELECT row_number() OVER (ORDER BY temp_celsius DESC NULLS FIRST, dt_datetime DESC NULLS FIRST, id)::INT AS place,
       id, city_name, country_code, temp_celsius, feels_like_celsius, humidity_percent, weather_main
FROM ({{facts}})
QUALIFY place <= 5
