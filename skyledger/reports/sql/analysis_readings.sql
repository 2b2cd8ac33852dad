SELECT id, city_name, country_code, temp_celsius, feels_like_celsius, temp_category, humidity_percent,
       humidity_category, pressure_hpa, wind_speed_mps, wind_strength, cloudiness_percent, visibility_meters,
       weather_main, weather_description, is_raining, is_snowing, weather_severity, daylight_hours,
       heat_index_diff, dt_datetime, extracted_at_datetime, date, hour, day_of_week, month, longitude, latitude
FROM ({{enriched_facts}})
ORDER BY dt_datetime DESC NULLS FIRST, id
