-- Each readable poll of recent plays once, with its entries as a list of JSON values.
SELECT * EXCLUDE (payload, body), json_extract(body, '$.items[*]') AS entries
FROM (SELECT DISTINCT *, TRY_CAST(payload AS JSON) AS body FROM play_responses)
WHERE json_type(body, '$.items') = 'ARRAY'
