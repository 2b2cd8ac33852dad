SELECT fetched_at::DATE AS date,
       CASE WHEN succeeded THEN 'ok' WHEN status_code = 200 THEN 'bad_body' WHEN status_code = 404 THEN 'not_found'
            WHEN status_code = 429 THEN 'rate_limited' WHEN status_code IS NULL THEN 'no_reply'
            ELSE 'http_error' END AS outcome,
       count(*) AS requests,
       count(DISTINCT run_id) AS runs,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY fetched_at::DATE) AS share_percent
FROM ({{replies}})
GROUP BY date, outcome
