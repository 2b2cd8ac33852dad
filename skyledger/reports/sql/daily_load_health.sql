WITH events AS (
    SELECT load_timestamp::DATE AS date, true AS is_load, status, records_loaded FROM load_history
    UNION ALL BY NAME
    SELECT loaded_at::DATE AS date, false AS is_load,
           (epoch_us(loaded_at) - epoch_us(extracted_at_datetime)) / 1e6 AS delay
    FROM weather_fact
)
SELECT date,
       count(*) FILTER (is_load) AS loads,
       count(*) FILTER (status = 'failed') AS failed_loads,
       count(*) FILTER (status = 'success' AND records_loaded = 0) AS empty_successes,
       coalesce(sum(records_loaded), 0)::BIGINT AS audited_records,
       count(*) FILTER (NOT is_load) AS stored_records,
       count(*) FILTER (delay > 3600) AS late_records,
       max(delay) AS max_delay_seconds
FROM events
GROUP BY date
