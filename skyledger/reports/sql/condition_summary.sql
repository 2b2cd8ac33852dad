SELECT row_number() OVER (ORDER BY count(*) DESC, weather_main NULLS LAST)::INT AS place,
       weather_main, count(*) AS count,
       round(avg(temp_celsius)::DECIMAL(30, 10), 2)::DOUBLE AS avg_temp
FROM ({{facts}})
GROUP BY weather_main
