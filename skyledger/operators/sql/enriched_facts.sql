WITH readings AS ({{facts}})
SELECT * FROM ({{enriched}})
