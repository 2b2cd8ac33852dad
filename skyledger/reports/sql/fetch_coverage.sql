WITH listed AS (
    SELECT lower(trim(city_query, ' ')) AS city_key, count(DISTINCT collector) AS collectors
    FROM city_list
    GROUP BY city_key
)
SELECT city_key, collectors, count(run_id) AS requests, count(*) FILTER (succeeded) AS successes,
       max(fetched_at) FILTER (succeeded) AS last_success_at
FROM listed LEFT JOIN ({{replies}}) ON lower(trim(city_query, ' ')) = city_key
GROUP BY city_key, collectors
