-- The great-circle distance of every two placed cities that are within a degree of latitude.
WITH placed AS (
    SELECT city_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM city_dimension
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT a.city_id, b.city_id AS other_id,
       2 * 6371 * asin(sqrt(least(1,
           sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
       ))) AS km
FROM placed a JOIN placed b ON b.lat BETWEEN a.lat - radians(1) AND a.lat + radians(1)
