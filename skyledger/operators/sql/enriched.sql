-- Each row of `readings` with the twelve derived columns.
SELECT *,
       CASE WHEN temp_celsius < 10 THEN 'Cold' WHEN temp_celsius < 20 THEN 'Cool' WHEN temp_celsius < 30 THEN 'Warm'
            WHEN temp_celsius >= 30 THEN 'Hot' ELSE 'Unknown' END AS temp_category,
       CASE WHEN humidity_percent < 30 THEN 'Dry' WHEN humidity_percent < 60 THEN 'Comfortable'
            WHEN humidity_percent >= 60 THEN 'Humid' ELSE 'Unknown' END AS humidity_category,
       CASE WHEN wind_speed_mps < 5 THEN 'Calm' WHEN wind_speed_mps < 10 THEN 'Moderate'
            WHEN wind_speed_mps >= 10 THEN 'Strong' ELSE 'Unknown' END AS wind_strength,
       (epoch_us(sunset_datetime) - epoch_us(sunrise_datetime)) / 1e6 / 3600 AS daylight_hours,
       feels_like_celsius - temp_celsius AS heat_index_diff,
       coalesce(rain_1h_mm > 0 OR rain_3h_mm > 0, false) AS is_raining,
       coalesce(snow_1h_mm > 0 OR snow_3h_mm > 0, false) AS is_snowing,
       round_even((abs(temp_celsius - 25) / 10 + wind_speed_mps / 5 + (100 - humidity_percent) / 50
                   + cloudiness_percent / 100) * 100, 0) / 100 AS weather_severity,
       dt_datetime::DATE AS date,
       hour(dt_datetime)::INT AS hour,
       dayname(dt_datetime) AS day_of_week,
       monthname(dt_datetime) AS month
FROM readings
