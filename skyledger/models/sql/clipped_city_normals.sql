WITH RECURSIVE passes AS (
    SELECT 0 AS pass, city_id, temp_celsius AS t FROM ({{observations}}) WHERE temp_celsius IS NOT NULL
    UNION ALL
    SELECT pass + 1, city_id, t
    FROM passes
    WHERE pass < 10
    WINDOW city AS (PARTITION BY city_id)
    QUALIFY (abs(t - avg(t) OVER city) > 3 * stddev_samp(t) OVER city + 1e-9) IS NOT TRUE
),
described AS (
    SELECT city_id, pass, count(*) AS n, avg(t) AS mean, stddev_samp(t) AS std FROM passes GROUP BY city_id, pass
)
SELECT city_id, min(n) AS kept, max(n) - min(n) AS removed, (count(DISTINCT n) - 1)::INT AS rounds,
       last(mean ORDER BY pass) AS normal_temp, last(std ORDER BY pass) AS std_temp
FROM described
GROUP BY city_id
