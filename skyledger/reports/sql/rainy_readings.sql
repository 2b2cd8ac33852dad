SELECT row_number() OVER (ORDER BY rain_1h_mm DESC NULLS FIRST, dt_datetime DESC NULLS FIRST, id) AS place,
       id, city_name, country_code, rain_1h_mm, rain_3h_mm, weather_description
FROM ({{enriched_facts}})
WHERE is_raining
