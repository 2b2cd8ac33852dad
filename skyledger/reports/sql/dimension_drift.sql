WITH last_facts AS (
    SELECT *, count(*) OVER (PARTITION BY city_id) AS facts
    FROM weather_fact
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY loaded_at DESC, id) = 1
)
SELECT coalesce(f.city_id, d.city_id) AS city_id,
       CASE WHEN d.city_id IS NULL THEN 'not_in_dimension'
            WHEN f.city_id IS NULL THEN 'no_facts'
            WHEN f.city_name <> d.city_name OR f.country_code IS DISTINCT FROM d.country_code
                OR f.timezone_offset_sec IS DISTINCT FROM d.timezone_offset_sec THEN 'differs' END AS issue,
       d.city_name AS dimension_name, f.city_name AS fact_name, coalesce(f.facts, 0) AS facts
FROM last_facts f FULL JOIN city_dimension d ON d.city_id = f.city_id
WHERE issue IS NOT NULL
