SELECT city_id, dt_datetime,
       count(*) OVER span AS observations_24h,
       avg(temp_celsius) OVER span AS avg_temp_24h,
       min(temp_celsius) OVER span AS min_temp_24h,
       max(temp_celsius) OVER span AS max_temp_24h
FROM ({{observations}})
WINDOW span AS (PARTITION BY city_id ORDER BY epoch_us(dt_datetime) RANGE 86400000000 - 1 PRECEDING)
