SELECT count(*) AS total_records,
       48 AS total_columns,
       count(*) - count(DISTINCT [city_name]) AS duplicate_cities,
       count(DISTINCT city_name) AS unique_cities,
       count(DISTINCT country_code) AS unique_countries,
       min(dt_datetime) AS earliest,
       max(dt_datetime) AS latest
FROM staged_readings
