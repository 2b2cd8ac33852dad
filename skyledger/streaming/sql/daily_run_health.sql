SELECT modified_at::DATE AS date,
       count(*) FILTER (NOT is_run) AS corrupt_files,
       count(*) FILTER (status = 'success') AS successful_runs,
       count(*) FILTER (is_run AND status IS DISTINCT FROM 'success') AS failed_runs,
       avg(duration_seconds) FILTER (duration_seconds <> 0) AS avg_duration
FROM ({{parsed_logs}})
GROUP BY date
