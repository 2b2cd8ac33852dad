SELECT *
FROM ({{transformed_readings}})
WHERE source_file = (SELECT file_name FROM raw_files ORDER BY modified_at DESC, file_name DESC LIMIT 1)
ORDER BY source_pos
LIMIT 5
