FROM ({{facts}})
UNION ALL BY NAME
SELECT staged.* EXCLUDE (source_file, source_pos), id, loaded_at
FROM ({{staged}}) AS staged JOIN ({{appended_facts}}) USING (source_file, source_pos)
