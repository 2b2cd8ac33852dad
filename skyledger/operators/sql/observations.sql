-- The fact loaded last for each city and observation time.
SELECT *
FROM ({{enriched_facts}})
WHERE dt_datetime IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY city_id, dt_datetime)
