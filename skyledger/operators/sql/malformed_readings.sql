WITH records AS (SELECT DISTINCT * FROM raw_readings)
SELECT source_file, source_pos, defect AS reason, payload FROM ({{inspected}}) WHERE defect IS NOT NULL
