WITH measured AS (SELECT * FROM ({{observations}}) WHERE temp_celsius IS NOT NULL),
hours AS (
    SELECT DISTINCT city_id, date_trunc('hour', dt_datetime) + to_hours(unnest(range(4))) AS hour_start FROM measured
)
SELECT hours.city_id, hour_start, dt_datetime AS observed_at, temp_celsius
FROM hours ASOF JOIN measured ON measured.city_id = hours.city_id AND hour_start >= dt_datetime
WHERE hour_start < dt_datetime + INTERVAL 3 HOUR
