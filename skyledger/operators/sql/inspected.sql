-- Each row of `records` with its 32 columns, its defect if any, and whether it states name and place.
WITH parsed AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM records),
texts AS (
    SELECT *,
           json_extract_string(doc, [
               '$.coord.lon', '$.coord.lat', '$.main.temp', '$.main.feels_like', '$.main.temp_min', '$.main.temp_max',
               '$.main.pressure', '$.main.humidity', '$.main.sea_level', '$.main.grnd_level',
               '$.wind.speed', '$.wind.deg', '$.wind.gust', '$.clouds.all', '$.visibility',
               '$.rain.1h', '$.rain.3h', '$.snow.1h', '$.snow.3h'
           ]) AS measures
    FROM parsed
),
numbers AS (
    SELECT *, [if(isfinite(TRY_CAST(m AS DOUBLE)), TRY_CAST(m AS DOUBLE), NULL) FOR m IN measures] AS n FROM texts
)
SELECT source_file, source_pos,
       TRY_CAST(doc ->> '$.id' AS BIGINT) AS city_id,
       doc ->> '$.name' AS city_name,
       doc ->> '$.sys.country' AS country_code,
       n[1] AS longitude, n[2] AS latitude,
       TRY_CAST(doc ->> '$.weather[0].id' AS INT) AS weather_id,
       doc ->> '$.weather[0].main' AS weather_main,
       doc ->> '$.weather[0].description' AS weather_description,
       doc ->> '$.weather[0].icon' AS weather_icon,
       n[3] AS temp_celsius, n[4] AS feels_like_celsius, n[5] AS temp_min_celsius, n[6] AS temp_max_celsius,
       n[7] AS pressure_hpa, n[8] AS humidity_percent, n[9] AS sea_level_hpa, n[10] AS ground_level_hpa,
       n[11] AS wind_speed_mps, n[12] AS wind_direction_deg, n[13] AS wind_gust_mps,
       n[14] AS cloudiness_percent, n[15] AS visibility_meters,
       if(json_exists(doc, '$.rain.1h'), n[16], 0) AS rain_1h_mm,
       if(json_exists(doc, '$.rain.3h'), n[17], 0) AS rain_3h_mm,
       if(json_exists(doc, '$.snow.1h'), n[18], 0) AS snow_1h_mm,
       if(json_exists(doc, '$.snow.3h'), n[19], 0) AS snow_3h_mm,
       TRY_CAST(doc ->> '$.dt' AS BIGINT) AS dt_unix,
       TRY_CAST(doc ->> '$.timezone' AS INT) AS timezone_offset_sec,
       TRY_CAST(doc ->> '$.sys.sunrise' AS BIGINT) AS sunrise_unix,
       TRY_CAST(doc ->> '$.sys.sunset' AS BIGINT) AS sunset_unix,
       doc ->> '$.extracted_at' AS extracted_at,
       doc ->> '$.extraction_source' AS extraction_source,
       payload,
       CASE WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(doc, '$.sys') <> 'OBJECT' THEN 'sys'
            WHEN json_type(doc, '$.coord') <> 'OBJECT' THEN 'coord'
            WHEN json_exists(doc, '$.weather') AND json_type(doc, '$.weather[0]') IS DISTINCT FROM 'OBJECT'
                THEN 'weather'
            WHEN json_type(doc, '$.main') <> 'OBJECT' THEN 'main'
            WHEN json_type(doc, '$.wind') <> 'OBJECT' THEN 'wind'
            WHEN json_type(doc, '$.clouds') <> 'OBJECT' THEN 'clouds'
            WHEN json_type(doc, '$.rain') <> 'OBJECT' THEN 'rain'
            WHEN json_type(doc, '$.snow') <> 'OBJECT' THEN 'snow' END AS defect,
       city_name IS NOT NULL AND measures[1] IS NOT NULL AND measures[2] IS NOT NULL AS located
FROM numbers
