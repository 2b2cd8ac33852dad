-- Outcomes and durations of the parsed `logs`.
SELECT count(*) FILTER (NOT is_run) AS corrupt_files,
       count(*) FILTER (is_run) AS total_runs,
       count(*) FILTER (status = 'success') AS successful_runs,
       total_runs - successful_runs AS failed_runs,
       100 * successful_runs / nullif(total_runs, 0) AS success_percent,
       100 * failed_runs / nullif(total_runs, 0) AS failed_percent,
       avg(duration_seconds) FILTER (duration_seconds <> 0) AS avg_duration,
       min(duration_seconds) FILTER (duration_seconds <> 0) AS min_duration,
       max(duration_seconds) FILTER (duration_seconds <> 0) AS max_duration
FROM logs
