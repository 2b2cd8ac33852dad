SELECT * FROM ({{staged}}) WHERE city_id IS NOT NULL AND city_name IS NOT NULL
