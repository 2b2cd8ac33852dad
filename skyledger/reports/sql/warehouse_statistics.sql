SELECT (SELECT count(*) FROM weather_fact) AS total_weather_records,
       (SELECT count(*) FROM city_dimension) AS total_cities,
       count(*) AS total_loads,
       max(load_timestamp) AS latest_load_time,
       last(records_loaded ORDER BY load_timestamp, id) AS latest_load_records,
       last(status ORDER BY load_timestamp, id) AS latest_load_status,
       (SELECT min(dt_datetime) FROM weather_fact) AS earliest_reading,
       (SELECT max(dt_datetime) FROM weather_fact) AS latest_reading
FROM load_history
