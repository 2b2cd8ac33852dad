WITH accepted AS (SELECT * FROM staged_readings WHERE city_id IS NOT NULL AND city_name IS NOT NULL)
SELECT * FROM ({{upserted}})
