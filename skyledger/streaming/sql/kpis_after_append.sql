-- The KPIs over the stored facts and the waiting readings that name their city.
WITH weather_fact AS (
    SELECT * FROM main.weather_fact
    UNION ALL BY NAME
    SELECT *,
           (SELECT coalesce(max(id), 0) FROM main.weather_fact)
               + row_number() OVER (ORDER BY source_file, source_pos) AS id
    FROM staged_readings
    WHERE city_id IS NOT NULL AND city_name IS NOT NULL
)
SELECT * FROM ({{kpi_summary}})
