-- The enriched waiting readings as CSV returns them: empty text has become null.
WITH readings AS ({{staged}})
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM ({{enriched}})
