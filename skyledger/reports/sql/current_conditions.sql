WITH latest AS (
    SELECT *, (max(epoch_us(dt_datetime)) OVER () - epoch_us(dt_datetime)) / 3.6e9 AS age_hours
    FROM weather_fact
    WHERE dt_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY dt_datetime DESC, id DESC) = 1
)
SELECT d.city_id, d.city_name, d.country_code,
       dt_datetime, temp_celsius, humidity_percent, wind_speed_mps, weather_main, age_hours
FROM city_dimension d LEFT JOIN latest ON latest.city_id = d.city_id
