SELECT weather_main, count(*) AS readings, 100 * count(*) / sum(count(*)) OVER () AS share_percent
FROM weather_fact
WHERE weather_main IS NOT NULL
GROUP BY weather_main
