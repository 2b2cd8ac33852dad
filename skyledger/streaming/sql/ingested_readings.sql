-- The facts that continuous loading stores, without their ids.
WITH readings AS ({{transformed_readings}})
SELECT * FROM readings WHERE source_file NOT IN ({{refused_batches}})
