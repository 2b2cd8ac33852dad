WITH marked AS (
    SELECT *,
           (city_name, country_code, timezone_offset_sec) IS DISTINCT FROM
           lag((city_name, country_code, timezone_offset_sec))
               OVER (PARTITION BY city_id ORDER BY loaded_at, id) AS changed
    FROM weather_fact
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY city_id ORDER BY loaded_at, id) AS version FROM marked
)
SELECT city_id, version, city_name, country_code, timezone_offset_sec,
       min(loaded_at) AS valid_from,
       lead(min(loaded_at)) OVER (PARTITION BY city_id ORDER BY version) AS valid_to,
       count(*) AS readings
FROM numbered
GROUP BY city_id, version, city_name, country_code, timezone_offset_sec
