-- Every run log with its typed fields. A field of the wrong type is null.
SELECT file_name, modified_at, log,
       row_number() OVER (ORDER BY file_name DESC) AS recency,
       coalesce(json_type(log) = 'OBJECT', false) AS is_run,
       CASE json_type(log, '$.run_id') WHEN 'VARCHAR' THEN log ->> '$.run_id' END AS run_id,
       CASE json_type(log, '$.status') WHEN 'VARCHAR' THEN log ->> '$.status' END AS status,
       CASE json_type(log, '$.error') WHEN 'VARCHAR' THEN log ->> '$.error' END AS error,
       CASE json_type(log, '$.start_time') WHEN 'VARCHAR' THEN log ->> '$.start_time' END AS start_time,
       CASE json_type(log, '$.end_time') WHEN 'VARCHAR' THEN log ->> '$.end_time' END AS end_time,
       TRY_CAST((log -> '$.duration_seconds')::VARCHAR AS DOUBLE) AS duration_seconds
FROM (SELECT *, TRY_CAST(content AS JSON) AS log FROM run_logs)
