-- The documents without the lines that five or more sources carry, counted exactly.
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines
), judged AS (
    SELECT *, content != '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 5 AS removed FROM trimmed
)
SELECT doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), ''), NULL) AS text,
    count(line) AS n_lines,
    count(line) FILTER (removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
