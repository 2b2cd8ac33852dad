-- Every request, and whether it brought a reading.
SELECT *, coalesce(status_code = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false) AS succeeded
FROM api_responses
