WITH RECURSIVE objects AS MATERIALIZED (
    SELECT row_number() OVER () AS record, TRY_CAST(payload AS JSON) AS node
    FROM raw_readings
    WHERE json_type(node) = 'OBJECT'
),
nodes AS (
    SELECT record, NULL::VARCHAR AS path, node FROM objects
    UNION ALL
    SELECT record,
           coalesce(concat(path || '.', '') || unnest(json_keys(node)), path || '[]'),
           unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes
)
SELECT path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS kind,
       count(*) AS occurrences,
       count(DISTINCT record) AS records,
       100 * count(DISTINCT record) / (SELECT count(*) FROM objects) AS percent_of_records
FROM nodes
WHERE path IS NOT NULL
GROUP BY path, kind
