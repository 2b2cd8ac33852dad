SELECT row_number() OVER (ORDER BY temp_celsius DESC, dt_datetime DESC NULLS FIRST, id)::INT AS place,
       id, city_name, temp_celsius
FROM ({{facts}})
WHERE temp_celsius IS NOT NULL
QUALIFY place <= 10
