-- The elements of every raw file that is one complete JSON array.
SELECT file_name AS source_file,
       (generate_subscripts(elements, 1) - 1)::INT AS source_pos,
       unnest(elements)::VARCHAR AS payload
FROM (SELECT file_name, json_extract(TRY_CAST(content AS JSON), '$[*]') AS elements FROM raw_files)
