WITH readings AS ({{csv_readings}}),
accepted AS (SELECT * FROM readings WHERE source_file NOT IN ({{refused_batches}})),
all_facts AS (SELECT city_id FROM weather_fact UNION ALL SELECT city_id FROM accepted)
SELECT * EXCLUDE (action), (SELECT count(*) FROM all_facts WHERE all_facts.city_id = cities.city_id) AS fact_count
FROM ({{upserted}}) cities
