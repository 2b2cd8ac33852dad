WITH readings AS ({{csv_readings}}),
outcomes AS (
    SELECT file_name,
           CASE WHEN file_name IN (SELECT regexp_extract(source_file, '[^/\\]*$')
                                   FROM load_history
                                   WHERE status = 'success' AND records_loaded > 0) THEN 'skipped'
                WHEN NOT readable OR file_name IN ({{refused_batches}}) THEN 'failed'
                ELSE 'success' END AS outcome
    FROM ({{csv_files}})
)
SELECT *, (SELECT count(*) FROM readings WHERE source_file = file_name AND outcome = 'success') AS records_loaded
FROM outcomes
