WITH failed AS (
    SELECT *, row_number() OVER (ORDER BY recency)::INT AS place, count(*) OVER () AS total_failed
    FROM ({{parsed_logs}})
    WHERE recency <= 50 AND status = 'failed'
),
failed_stages AS (
    SELECT file_name, stage AS failed_stage, coalesce(stage_error, 'Unknown') AS stage_error
    FROM ({{log_stages}})
    WHERE stage_status = 'failed'
)
SELECT place, file_name, coalesce(run_id, 'N/A') AS run_id, coalesce(start_time, 'N/A') AS start_time,
       coalesce(error, 'Unknown error') AS error, failed_stage, stage_error, total_failed
FROM failed LEFT JOIN failed_stages USING (file_name)
WHERE place <= 10
