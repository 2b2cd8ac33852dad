SELECT f.id, f.city_id, d.city_id IS NOT NULL AS known_city,
       if(known_city, d.city_name, f.city_name) AS city_name,
       if(known_city, d.country_code, f.country_code) AS country_code,
       dt_datetime, weather_severity
FROM ({{enriched_facts}}) f LEFT JOIN city_dimension d ON d.city_id = f.city_id
WHERE weather_severity >= 6
