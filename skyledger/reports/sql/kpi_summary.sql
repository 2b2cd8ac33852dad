WITH facts AS (SELECT *, row_number() OVER (ORDER BY dt_datetime DESC NULLS FIRST, id) AS tie FROM ({{enriched_facts}}))
SELECT count(*) AS records_analyzed,
       count(DISTINCT city_name) AS total_cities,
       count(DISTINCT country_code) AS total_countries,
       avg(temp_celsius) AS avg_temperature,
       max(temp_celsius) AS max_temperature,
       min(temp_celsius) AS min_temperature,
       avg(humidity_percent) AS avg_humidity,
       avg(wind_speed_mps) AS avg_wind_speed,
       count(*) FILTER (is_raining) AS cities_with_rain,
       first(city_name ORDER BY temp_celsius DESC, tie) FILTER (temp_celsius IS NOT NULL) AS hottest_city,
       first(city_name ORDER BY temp_celsius, tie) FILTER (temp_celsius IS NOT NULL) AS coldest_city,
       first(city_name ORDER BY humidity_percent DESC, tie) FILTER (humidity_percent IS NOT NULL) AS most_humid_city,
       first(city_name ORDER BY wind_speed_mps DESC, tie) FILTER (wind_speed_mps IS NOT NULL) AS windiest_city
FROM facts
