SELECT d.city_id, d.city_name, d.country_code,
       count(*) AS strong_readings, max(wind_speed_mps) AS max_wind, max(dt_datetime) AS last_strong_at
FROM city_dimension d JOIN ({{facts}}) f ON f.city_id = d.city_id
WHERE wind_speed_mps >= 10
GROUP BY ALL
