SELECT column_name, missing, (SELECT count(*) FROM weather_fact) AS total_rows
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({{facts}})) ON COLUMNS(*) INTO NAME column_name VALUE missing)
