SELECT file_name,
       CASE WHEN content IS NULL THEN 'unreadable'
            WHEN document IS NULL THEN 'corrupt'
            WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
            WHEN json_array_length(document) = 0 THEN 'no_records'
            ELSE 'ok' END AS state,
       coalesce(json_array_length(document), 0)::BIGINT AS records,
       coalesce(len([kind FOR kind IN json_type(document, '$[*]') IF kind = 'OBJECT']), 0) AS objects
FROM (SELECT *, TRY_CAST(content AS JSON) AS document FROM raw_files)
