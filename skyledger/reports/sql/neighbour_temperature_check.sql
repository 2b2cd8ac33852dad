WITH daily AS (
    SELECT city_id, date, avg(temp_celsius) AS avg_temp
    FROM ({{enriched_facts}})
    WHERE date IS NOT NULL AND temp_celsius IS NOT NULL
    GROUP BY city_id, date
)
SELECT own.city_id, own.date, own.avg_temp, count(*) AS neighbours, avg(other.avg_temp) AS neighbour_temp,
       abs(own.avg_temp - neighbour_temp) > 5 + 1e-10 AS suspect
FROM daily own
JOIN ({{city_distances}}) near ON near.city_id = own.city_id AND near.other_id <> own.city_id AND km <= 50
JOIN daily other ON other.city_id = near.other_id AND other.date = own.date
GROUP BY own.city_id, own.date, own.avg_temp
