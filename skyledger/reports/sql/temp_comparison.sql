SELECT row_number() OVER (ORDER BY temp_celsius DESC NULLS LAST, dt_datetime DESC NULLS FIRST, id) AS place,
       id, city_name, temp_celsius, feels_like_celsius,
       round_even(temp_celsius * 10, 0) / 10 AS temp_label,
       round_even(feels_like_celsius * 10, 0) / 10 AS feels_like_label
FROM ({{facts}})
