WITH records AS (SELECT run_id AS source_file, source_pos, payload FROM ({{landed_readings}})),
well_formed AS (SELECT * FROM ({{inspected}}) WHERE defect IS NULL),
readings AS ({{cleaned}}),
runs AS (
    SELECT run_id,
           (SELECT count(*) FROM records WHERE source_file = run_id) AS extracted,
           (SELECT count(*) FROM well_formed WHERE source_file = run_id) AS flattened,
           (SELECT count(*) FROM readings WHERE source_file = run_id) AS cleaned,
           run_id IN ({{refused_batches}}) AS refused
    FROM (SELECT DISTINCT run_id FROM api_responses)
),
stopped AS (
    SELECT *,
           CASE WHEN extracted = 0 THEN 'extraction' WHEN flattened = 0 THEN 'transformation'
                WHEN refused THEN 'loading' END AS failed_stage
    FROM runs
),
history AS (
    SELECT '' AS since, temp_celsius FROM ({{facts}})
    UNION ALL
    SELECT source_file, temp_celsius FROM readings WHERE source_file NOT IN ({{refused_batches}})
)
SELECT run_id,
       if(failed_stage IS NULL, 'success', 'failed') AS status,
       failed_stage,
       nullif(extracted, 0) AS records_extracted,
       nullif(flattened, 0) AS records_input,
       if(flattened > 0, cleaned, NULL) AS records_output,
       if(failed_stage IS NULL, cleaned, NULL) AS records_loaded,
       if(failed_stage IS NULL, (SELECT count(*) FROM history WHERE since <= run_id), NULL) AS records_analyzed,
       if(failed_stage IS NULL, (SELECT avg(temp_celsius) FROM history WHERE since <= run_id), NULL) AS avg_temperature
FROM stopped
