-- The observations of the test period with what came three to four hours later.
WITH observed AS ({{observations}})
SELECT now.city_id, now.dt_datetime, now.temp_celsius, later.temp_celsius AS actual_temp, later.is_raining AS rained
FROM observed now
ASOF JOIN observed later ON later.city_id = now.city_id AND now.dt_datetime + INTERVAL 3 HOUR <= later.dt_datetime
WHERE later.dt_datetime <= now.dt_datetime + INTERVAL 4 HOUR AND now.dt_datetime >= '2024-03-09'
