SELECT source_file, source_pos, city_id, extracted_at, city_name, dt_datetime, temp_celsius,
       count(*) OVER (PARTITION BY city_id, extracted_at) AS copies
FROM staged_readings
QUALIFY row_number() OVER (PARTITION BY city_id, extracted_at ORDER BY source_file, source_pos) = 1
