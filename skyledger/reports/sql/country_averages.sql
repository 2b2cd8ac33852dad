SELECT row_number() OVER (ORDER BY avg_temp DESC NULLS FIRST, country_code NULLS LAST)::INT AS place, *
FROM (
    SELECT country_code, count(*) AS city_count,
           round(avg(temp_celsius)::DECIMAL(30, 10), 2)::DOUBLE AS avg_temp,
           round(avg(humidity_percent)::DECIMAL(30, 10), 2)::DOUBLE AS avg_humidity
    FROM ({{facts}})
    GROUP BY country_code
)
