WITH intervals AS (
    SELECT city_id,
           lag(dt_datetime) OVER (PARTITION BY city_id ORDER BY dt_datetime) AS gap_start,
           dt_datetime AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM ({{observations}})
)
SELECT *, median(gap_seconds) OVER (PARTITION BY city_id) AS usual_seconds
FROM intervals
QUALIFY gap_seconds > 3600 AND gap_seconds > 3 * usual_seconds
