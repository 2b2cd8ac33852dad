SELECT row_number() OVER (ORDER BY recency)::INT AS place,
       file_name,
       coalesce(run_id, 'N/A') AS run_id,
       if(status = 'success', '[OK] success', '[FAIL] ' || coalesce(status, 'unknown')) AS status_label,
       coalesce(start_time[:19], 'N/A') AS started,
       coalesce(duration_seconds, 0) AS duration_seconds,
       (SELECT count(*) FILTER (stage_status = 'success') || '/' || count(*)
        FROM ({{log_stages}}) stages
        WHERE stages.file_name = logs.file_name) AS stage_ratio
FROM ({{parsed_logs}}) logs
WHERE is_run AND recency <= 20
QUALIFY place <= 10
