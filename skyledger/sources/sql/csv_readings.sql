WITH split AS (
    SELECT file_name,
           [regexp_replace(line, '\r$', '')
            FOR line IN regexp_extract_all(content, '(?:"[^"]*"|[^"\n])+')
            IF regexp_matches(line, '\S')][2:] AS records
    FROM ({{csv_files}})
    WHERE readable
),
records AS (
    SELECT file_name AS source_file, (generate_subscripts(records, 1) - 1)::INT AS source_pos, unnest(records) AS record
    FROM split
),
fields AS (
    SELECT source_file, source_pos,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts
    FROM records
),
typed AS (
    SELECT *,
           [if(isfinite(TRY_CAST(field AS DOUBLE)), TRY_CAST(field AS DOUBLE), NULL) FOR field IN texts] AS doubles,
           [TRY_CAST(regexp_extract(field, '^(-?\d+)(\.0*)?$', 1) AS BIGINT) FOR field IN texts] AS wholes,
           [TRY_CAST(regexp_extract(field, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP)
            FOR field IN texts] AS times
    FROM fields
)
SELECT source_file, source_pos,
       wholes[1] AS city_id, texts[2] AS city_name, texts[3] AS country_code,
       doubles[4] AS longitude, doubles[5] AS latitude,
       TRY_CAST(wholes[6] AS INT) AS weather_id,
       texts[7] AS weather_main, texts[8] AS weather_description, texts[9] AS weather_icon,
       doubles[10] AS temp_celsius, doubles[11] AS feels_like_celsius,
       doubles[12] AS temp_min_celsius, doubles[13] AS temp_max_celsius,
       doubles[14] AS pressure_hpa, doubles[15] AS humidity_percent,
       doubles[16] AS sea_level_hpa, doubles[17] AS ground_level_hpa,
       doubles[18] AS wind_speed_mps, doubles[19] AS wind_direction_deg, doubles[20] AS wind_gust_mps,
       doubles[21] AS cloudiness_percent, doubles[22] AS visibility_meters,
       doubles[23] AS rain_1h_mm, doubles[24] AS rain_3h_mm, doubles[25] AS snow_1h_mm, doubles[26] AS snow_3h_mm,
       wholes[27] AS dt_unix, TRY_CAST(wholes[28] AS INT) AS timezone_offset_sec,
       wholes[29] AS sunrise_unix, wholes[30] AS sunset_unix,
       texts[31] AS extracted_at, texts[32] AS extraction_source,
       times[33] AS dt_datetime, times[34] AS sunrise_datetime,
       times[35] AS sunset_datetime, times[36] AS extracted_at_datetime
FROM typed
