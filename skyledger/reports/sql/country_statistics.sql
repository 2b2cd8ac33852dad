SELECT row_number() OVER (ORDER BY avg_temp DESC NULLS LAST, country_code)::INT AS place, *
FROM (
    SELECT country_code,
           round_even(round(avg(temp_celsius) * 100, 8), 0) / 100 AS avg_temp,
           round_even(round(avg(humidity_percent) * 100, 8), 0) / 100 AS avg_humidity,
           round_even(round(avg(wind_speed_mps) * 100, 8), 0) / 100 AS avg_wind,
           count(*) AS cities
    FROM ({{facts}})
    WHERE country_code IS NOT NULL
    GROUP BY country_code
)
