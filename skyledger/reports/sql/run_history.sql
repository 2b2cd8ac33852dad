WITH runs AS (
    SELECT file_name, run_id, status, error,
           TRY_CAST(regexp_extract(COLUMNS('_time$'), '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?$') AS TIMESTAMP)
    FROM ({{parsed_logs}})
    WHERE is_run
)
SELECT file_name, run_id, status, error, start_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS elapsed_seconds,
       stage, stage_status, stage_seconds, stage_records
FROM runs LEFT JOIN ({{log_stages}}) USING (file_name)
