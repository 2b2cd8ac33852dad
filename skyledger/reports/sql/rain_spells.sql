WITH marked AS (
    SELECT *, (lag(is_raining) OVER series AND dt_datetime <= lag(dt_datetime) OVER series + INTERVAL 4 HOUR) AS goes_on
    FROM ({{observations}})
    WINDOW series AS (PARTITION BY city_id ORDER BY dt_datetime)
),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY city_id ORDER BY dt_datetime) AS spell
    FROM marked
    WHERE is_raining
)
SELECT city_id, min(dt_datetime) AS spell_start, max(dt_datetime) AS spell_end,
       count(*) AS observations, max(rain_1h_mm) AS peak_rain_1h_mm
FROM numbered
GROUP BY city_id, spell
