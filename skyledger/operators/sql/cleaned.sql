-- The valid first copies among `records`, with their timestamps.
WITH firsts AS (
    SELECT *
    FROM ({{inspected}})
    WHERE defect IS NULL
    QUALIFY row_number() OVER (PARTITION BY source_file, city_id, extracted_at ORDER BY source_pos) = 1
),
timed AS (
    SELECT *,
           [make_timestamp(if(s BETWEEN -62135596800 AND 253402300799, s, NULL) * 1000000)
            FOR s IN [dt_unix, sunrise_unix, sunset_unix]] AS times
    FROM firsts
)
SELECT * EXCLUDE (payload, defect, located, times),
       times[1] AS dt_datetime, times[2] AS sunrise_datetime, times[3] AS sunset_datetime,
       TRY_CAST(regexp_extract(extracted_at, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?$') AS TIMESTAMP)
           AS extracted_at_datetime
FROM timed
WHERE located AND temp_celsius BETWEEN -50 AND 60 AND humidity_percent BETWEEN 0 AND 100
