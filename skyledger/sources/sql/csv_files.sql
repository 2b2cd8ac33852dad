-- Every processed file, and whether it starts with the expected header.
SELECT *,
       coalesce(regexp_matches(content, '^' || concat_ws(',',
           'city_id,city_name,country_code,longitude,latitude',
           'weather_id,weather_main,weather_description,weather_icon',
           'temp_celsius,feels_like_celsius,temp_min_celsius,temp_max_celsius',
           'pressure_hpa,humidity_percent,sea_level_hpa,ground_level_hpa',
           'wind_speed_mps,wind_direction_deg,wind_gust_mps,cloudiness_percent,visibility_meters',
           'rain_1h_mm,rain_3h_mm,snow_1h_mm,snow_3h_mm',
           'dt_unix,timezone_offset_sec,sunrise_unix,sunset_unix,extracted_at,extraction_source',
           'dt_datetime,sunrise_datetime,sunset_datetime,extracted_at_datetime'
       ) || '(,temp_category,humidity_category,wind_strength,daylight_hours,heat_index_diff,is_raining,is_snowing'
         || ',weather_severity,date,hour,day_of_week,month)?(\r?\n|$)'), false) AS readable
FROM processed_files
