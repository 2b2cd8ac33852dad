WITH claims AS (
    SELECT file_name,
           regexp_extract(log ->> '$.stages.transformation.filepath', '[^/\\]*$') AS csv_file,
           TRY_CAST((log -> '$.stages.transformation.records_output')::VARCHAR AS BIGINT) AS expected_records
    FROM ({{parsed_logs}})
    WHERE (log ->> '$.stages.loading.status') = 'success'
)
SELECT file_name, csv_file, expected_records,
       count(id) AS audit_rows,
       coalesce(sum(records_loaded), 0)::BIGINT AS audited_records,
       CASE WHEN audit_rows = 0 THEN 'unaudited' WHEN audit_rows > 1 THEN 'repeated'
            WHEN audited_records = expected_records THEN 'ok' ELSE 'mismatch' END AS verdict
FROM claims LEFT JOIN load_history ON status = 'success' AND regexp_extract(source_file, '[^/\\]*$') = csv_file
GROUP BY file_name, csv_file, expected_records
