WITH peaks AS (
    SELECT country_code, city_id, city_name, weather_severity AS peak_severity,
           count(*) OVER (PARTITION BY country_code, city_id) AS readings
    FROM ({{enriched_facts}})
    WHERE weather_severity IS NOT NULL AND country_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country_code, city_id ORDER BY weather_severity DESC, dt_datetime DESC NULLS FIRST, id
    ) = 1
)
SELECT country_code,
       row_number() OVER (PARTITION BY country_code ORDER BY peak_severity DESC, city_id)::INT AS place,
       city_id, city_name, peak_severity, readings
FROM peaks
QUALIFY place <= 3
