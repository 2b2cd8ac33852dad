SELECT id, temp_category, humidity_category, wind_strength, daylight_hours, heat_index_diff, is_raining, is_snowing,
       weather_severity, date, hour, day_of_week, month
FROM ({{enriched_facts}})
