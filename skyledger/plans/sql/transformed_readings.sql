WITH records AS ({{raw_file_records}}),
readings AS ({{cleaned}})
SELECT * FROM ({{enriched}})
