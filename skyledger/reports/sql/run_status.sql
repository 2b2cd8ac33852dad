WITH logs AS (SELECT * FROM ({{parsed_logs}}) WHERE recency <= 20),
latest AS (SELECT * FROM logs WHERE is_run ORDER BY recency LIMIT 1)
SELECT * EXCLUDE (failed_percent) RENAME (success_percent AS success_rate),
       (SELECT coalesce(run_id, 'N/A') FROM latest) AS latest_run_id,
       (SELECT coalesce(status, 'unknown') FROM latest) AS latest_status
FROM ({{run_figures}})
