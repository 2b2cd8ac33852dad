WITH records AS (SELECT * FROM raw_readings)
SELECT * FROM ({{cleaned}})
