WITH latest AS (SELECT * FROM ({{parsed_logs}}) WHERE is_run AND recency <= 20 ORDER BY recency LIMIT 1)
SELECT coalesce(run_id, 'N/A') AS run_id,
       if(status = 'success', '[OK] SUCCESS', '[ERROR] FAILED') AS status_label,
       if(status = 'success', NULL, coalesce(error, 'Unknown error')) AS error,
       stage,
       upper(stage[:1]) || lower(stage[2:]) AS stage_label,
       if(stage IS NULL, NULL, coalesce(stage_status, 'unknown')) AS stage_status,
       if(stage IS NULL, NULL, coalesce(stage_seconds, 0)) AS stage_seconds,
       if(stage IS NULL, NULL, coalesce(stage_records::VARCHAR, 'N/A')) AS stage_records
FROM latest LEFT JOIN ({{log_stages}}) USING (file_name)
