WITH facts AS ({{facts}}),
points AS (
    SELECT country_code, 'temp_humidity' AS pair, temp_celsius AS x, humidity_percent AS y FROM facts
    UNION ALL
    SELECT country_code, 'humidity_wind', humidity_percent, wind_speed_mps FROM facts
),
fitted AS (
    SELECT country_code, pair, count(x + y) AS n,
           count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 AS varies,
           corr(y, x) AS correlation, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    WHERE country_code IS NOT NULL
    GROUP BY country_code, pair
)
SELECT country_code, pair, n, CASE WHEN varies THEN COLUMNS(['correlation', 'slope', 'intercept']) END
FROM fitted
