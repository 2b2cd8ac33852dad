SELECT file_name, coalesce(json_valid(content), false) AS is_valid, coalesce(length(content), 0) AS n_chars
FROM run_logs
