-- The fact table with NaN read as null.
SELECT CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR NOT isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)) THEN COLUMNS(*) END
FROM weather_fact
