SELECT row_number() OVER (ORDER BY weather_severity DESC NULLS FIRST, dt_datetime DESC NULLS FIRST, id)::INT AS place,
       id, city_name, country_code, temp_celsius, humidity_percent, wind_speed_mps, weather_main, weather_severity
FROM ({{enriched_facts}})
WHERE temp_celsius > 25
QUALIFY place <= 10
