WITH records AS (SELECT * FROM raw_readings)
SELECT * EXCLUDE (payload, defect, located) FROM ({{inspected}}) WHERE defect IS NULL
