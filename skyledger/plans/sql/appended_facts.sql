SELECT (SELECT coalesce(max(id), 0) FROM weather_fact) + row_number() OVER (ORDER BY source_file, source_pos) AS id,
       source_file, source_pos, city_id, city_name, dt_datetime, temp_celsius,
       TIMESTAMP '2024-03-20' AS loaded_at
FROM staged_readings
WHERE city_id IS NOT NULL AND city_name IS NOT NULL
