SELECT country_code, count(*) AS readings,
       100 * count(*) FILTER (temp_category = 'Cold') / count(*) AS cold_percent,
       100 * count(*) FILTER (temp_category = 'Cool') / count(*) AS cool_percent,
       100 * count(*) FILTER (temp_category = 'Warm') / count(*) AS warm_percent,
       100 * count(*) FILTER (temp_category = 'Hot') / count(*) AS hot_percent
FROM ({{enriched_facts}})
WHERE country_code IS NOT NULL
GROUP BY country_code
