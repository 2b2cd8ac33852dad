WITH records AS (SELECT * FROM raw_readings),
fates AS (
    SELECT source_file,
           CASE WHEN defect IS NOT NULL THEN 'malformed'
                WHEN row_number() OVER (PARTITION BY source_file, defect, city_id, extracted_at ORDER BY source_pos) > 1
                    THEN 'duplicate'
                WHEN NOT located THEN 'missing_field'
                WHEN (temp_celsius BETWEEN -50 AND 60) IS NOT TRUE THEN 'bad_temperature'
                WHEN (humidity_percent BETWEEN 0 AND 100) IS NOT TRUE THEN 'bad_humidity'
                ELSE 'kept' END AS fate
    FROM ({{inspected}})
)
SELECT source_file,
       count(*) AS rows_in,
       count(*) FILTER (fate = 'malformed') AS malformed,
       count(*) FILTER (fate = 'duplicate') AS duplicate,
       count(*) FILTER (fate = 'missing_field') AS missing_field,
       count(*) FILTER (fate = 'bad_temperature') AS bad_temperature,
       count(*) FILTER (fate = 'bad_humidity') AS bad_humidity,
       count(*) FILTER (fate = 'kept') AS rows_out
FROM fates
GROUP BY source_file
