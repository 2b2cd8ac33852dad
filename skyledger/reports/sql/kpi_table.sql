SELECT lines.*
FROM ({{kpi_summary}}), LATERAL (VALUES
    (1, 'Total Cities', total_cities::VARCHAR),
    (2, 'Total Countries', total_countries::VARCHAR),
    (3, 'Avg Temperature', printf('%.1f°C', round(avg_temperature, 1))),
    (4, 'Max Temperature', printf('%.1f°C (%s)', round(max_temperature, 1), hottest_city)),
    (5, 'Min Temperature', printf('%.1f°C (%s)', round(min_temperature, 1), coldest_city)),
    (6, 'Avg Humidity', printf('%.1f%%', round(avg_humidity, 1))),
    (7, 'Avg Wind Speed', printf('%.1f m/s', round(avg_wind_speed, 1))),
    (8, 'Cities with Rain', cities_with_rain::VARCHAR),
    (9, 'Most Humid City', most_humid_city),
    (10, 'Windiest City', windiest_city)
) lines(place, metric, value)
