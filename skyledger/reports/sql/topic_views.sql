WITH readings AS (SELECT * FROM ({{staged}}) QUALIFY source_file = max(source_file) OVER ()),
newest AS ({{enriched}})
SELECT 'temperature' AS topic, source_pos, city_name, temp_celsius, temp_category, feels_like_celsius
FROM newest
UNION ALL BY NAME
SELECT 'wind_humidity' AS topic, source_pos, city_name, wind_speed_mps, wind_strength, humidity_percent,
       humidity_category
FROM newest
UNION ALL BY NAME
SELECT 'conditions' AS topic, source_pos, city_name, weather_main, weather_description, cloudiness_percent
FROM newest
UNION ALL BY NAME
SELECT 'derived' AS topic, source_pos, city_name, weather_severity, daylight_hours, is_raining
FROM newest
