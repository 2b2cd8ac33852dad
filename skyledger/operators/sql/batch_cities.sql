SELECT city_id, city_name, country_code, longitude, latitude, timezone_offset_sec
FROM staged_readings
WHERE city_id IS NOT NULL AND city_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY source_file DESC, source_pos) = 1
