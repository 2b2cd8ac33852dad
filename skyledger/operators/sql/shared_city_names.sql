SELECT city_name, count(city_id) AS cities
FROM (SELECT city_id, city_name FROM staged_readings UNION SELECT city_id, city_name FROM city_dimension)
WHERE city_name IS NOT NULL
GROUP BY city_name
HAVING cities > 1
