WITH fetched AS (
    SELECT *, 'fact' AS origin FROM weather_fact
    UNION ALL BY NAME
    SELECT *, 'staged' AS origin FROM staged_readings
)
SELECT city_id, dt_datetime, city_name, temp_celsius, humidity_percent, wind_speed_mps, extracted_at_datetime, origin,
       count(*) OVER (PARTITION BY city_id, dt_datetime) AS fetches
FROM fetched
WHERE city_id IS NOT NULL AND dt_datetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_id, dt_datetime
    ORDER BY extracted_at_datetime DESC NULLS LAST, origin = 'staged' DESC, id DESC, source_file DESC, source_pos DESC
) = 1
