SELECT 'all' AS scope, * FROM (WITH logs AS ({{parsed_logs}}) {{run_figures}})
UNION ALL
SELECT 'newest_100', * FROM (WITH logs AS (SELECT * FROM ({{parsed_logs}}) WHERE recency <= 100) {{run_figures}})
