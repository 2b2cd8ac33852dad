-- The city dimension after loading the rows of `accepted`.
WITH incoming AS (
    SELECT city_id, city_name, country_code, longitude, latitude, timezone_offset_sec
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY source_file DESC, source_pos) = 1
)
SELECT incoming.*,
       if(known.city_id IS NULL, TIMESTAMP '2024-03-20', known.first_seen) AS first_seen,
       TIMESTAMP '2024-03-20' AS last_updated,
       if(known.city_id IS NULL, 'inserted', 'updated') AS action
FROM incoming LEFT JOIN city_dimension known ON known.city_id = incoming.city_id
UNION ALL
SELECT *, 'kept' FROM city_dimension WHERE city_id NOT IN (SELECT city_id FROM incoming)
