-- The successful replies, stamped and numbered. The spelling of `payload` may differ from Spark's.
SELECT run_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY request_pos) - 1)::INT AS source_pos,
       request_pos,
       city_query,
       regexp_replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '\.0{6}$', '') AS extracted_at,
       'weather_api' AS extraction_source,
       json_merge_patch(
           body, json_object('extracted_at', extracted_at, 'extraction_source', extraction_source)
       )::VARCHAR AS payload
FROM ({{replies}})
WHERE succeeded
