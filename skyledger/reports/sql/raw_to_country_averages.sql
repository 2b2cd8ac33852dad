SELECT country_code, count(*) AS city_count,
       round(avg(temp_celsius)::DECIMAL(30, 10), 2)::DOUBLE AS avg_temp,
       round(avg(humidity_percent)::DECIMAL(30, 10), 2)::DOUBLE AS avg_humidity
FROM ({{clean_readings}})
GROUP BY country_code
