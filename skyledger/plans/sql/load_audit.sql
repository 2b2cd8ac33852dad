WITH checked AS (
    SELECT source_file, source_pos,
           'record ' || source_pos || ': ' || CASE
               WHEN city_id IS NULL THEN 'city_id is missing'
               WHEN city_name IS NULL THEN 'city_name is missing'
               WHEN length(city_name) > 100 THEN 'city_name is longer than 100 characters'
               WHEN length(country_code) > 10 THEN 'country_code is longer than 10 characters'
               WHEN length(weather_main) > 50 THEN 'weather_main is longer than 50 characters'
               WHEN length(weather_description) > 200 THEN 'weather_description is longer than 200 characters'
               WHEN length(weather_icon) > 10 THEN 'weather_icon is longer than 10 characters'
               WHEN length(extracted_at) > 50 THEN 'extracted_at is longer than 50 characters'
               WHEN length(extraction_source) > 100 THEN 'extraction_source is longer than 100 characters'
           END AS problem
    FROM staged_readings
)
SELECT (SELECT coalesce(max(id), 0) FROM load_history) + row_number() OVER (ORDER BY source_file) AS id,
       TIMESTAMP '2024-03-20' AS load_timestamp,
       if(count(problem) = 0, count(*), 0) AS records_loaded,
       source_file,
       if(count(problem) = 0, 'success', 'failed') AS status,
       arg_min(problem, source_pos) AS error_message
FROM checked
GROUP BY source_file
