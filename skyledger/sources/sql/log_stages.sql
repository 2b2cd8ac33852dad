-- Every stage entry of every run.
WITH entries AS (
    SELECT file_name, unnest(json_keys(log, '$.stages')) AS stage, unnest(json_extract(log, '$.stages.*')) AS entry
    FROM ({{parsed_logs}})
)
SELECT file_name, stage,
       CASE json_type(entry, '$.status') WHEN 'VARCHAR' THEN entry ->> '$.status' END AS stage_status,
       TRY_CAST((entry -> '$.duration_seconds')::VARCHAR AS DOUBLE) AS stage_seconds,
       coalesce(TRY_CAST((entry -> '$.records')::VARCHAR AS BIGINT),
                TRY_CAST((entry -> '$.records_loaded')::VARCHAR AS BIGINT),
                TRY_CAST((entry -> '$.records_output')::VARCHAR AS BIGINT)) AS stage_records,
       CASE json_type(entry, '$.error') WHEN 'VARCHAR' THEN entry ->> '$.error' END AS stage_error
FROM entries
