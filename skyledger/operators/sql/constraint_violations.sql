WITH counted AS (
    SELECT count(*) FILTER (city_id IS NULL) AS "not_null city_id",
           count(*) FILTER (city_name IS NULL) AS "not_null city_name",
           count(*) FILTER (length(city_name) > 100) AS "max_length city_name",
           count(*) FILTER (length(country_code) > 10) AS "max_length country_code",
           count(*) FILTER (length(weather_main) > 50) AS "max_length weather_main",
           count(*) FILTER (length(weather_description) > 200) AS "max_length weather_description",
           count(*) FILTER (length(weather_icon) > 10) AS "max_length weather_icon",
           count(*) FILTER (length(extracted_at) > 50) AS "max_length extracted_at",
           count(*) FILTER (length(extraction_source) > 100) AS "max_length extraction_source"
    FROM staged_readings
)
SELECT split_part(label, ' ', 1) AS rule, split_part(label, ' ', 2) AS column_name, violations
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME label VALUE violations)
UNION ALL
SELECT 'unique', 'city_name', count(*) FROM ({{shared_city_names}})
