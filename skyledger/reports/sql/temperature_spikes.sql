SELECT id, city_id, dt_datetime, temp_celsius,
       lag(temp_celsius) OVER series AS previous_temp, lead(temp_celsius) OVER series AS next_temp
FROM ({{observations}})
WHERE temp_celsius IS NOT NULL
WINDOW series AS (PARTITION BY city_id ORDER BY dt_datetime)
QUALIFY lag(dt_datetime) OVER series >= dt_datetime - INTERVAL 4 HOUR
    AND lead(dt_datetime) OVER series <= dt_datetime + INTERVAL 4 HOUR
    AND (temp_celsius - previous_temp > 8 AND temp_celsius - next_temp > 8
         OR previous_temp - temp_celsius > 8 AND next_temp - temp_celsius > 8)
