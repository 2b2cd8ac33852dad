WITH readings AS (
    SELECT * REPLACE (
        nullif(city_name, '') AS city_name, nullif(country_code, '') AS country_code,
        nullif(weather_main, '') AS weather_main, nullif(weather_description, '') AS weather_description,
        nullif(weather_icon, '') AS weather_icon,
        nullif(extracted_at, '') AS extracted_at, nullif(extraction_source, '') AS extraction_source
    )
    FROM ({{transformed_readings}})
)
SELECT (SELECT coalesce(max(id), 0) FROM weather_fact) + row_number() OVER (ORDER BY source_file, source_pos) AS id,
       *, TIMESTAMP '2024-03-20' AS loaded_at
FROM readings
WHERE source_file NOT IN ({{refused_batches}})
