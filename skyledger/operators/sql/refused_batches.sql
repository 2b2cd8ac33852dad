-- The batches of `readings` that hold a row which the warehouse refuses.
SELECT DISTINCT source_file
FROM readings
WHERE city_id IS NULL OR city_name IS NULL
   OR length(city_name) > 100 OR length(country_code) > 10
   OR length(weather_main) > 50 OR length(weather_description) > 200 OR length(weather_icon) > 10
   OR length(extracted_at) > 50 OR length(extraction_source) > 100
