WITH entries AS (
    SELECT *, if(stage_status = 'failed', string_split(stage_error, chr(10))[1], NULL) AS headline,
           count(headline) OVER (PARTITION BY stage, headline) AS frequency
    FROM ({{log_stages}})
)
SELECT stage, count(*) AS attempts, count(*) FILTER (stage_status = 'failed') AS failures,
       avg(stage_seconds) AS avg_seconds,
       quantile_cont(stage_seconds, 0.5) AS median_seconds,
       quantile_cont(stage_seconds, 0.95) AS p95_seconds,
       max(stage_seconds) AS max_seconds,
       first(headline ORDER BY frequency DESC, headline) AS top_error
FROM entries
GROUP BY stage
