-- uses: all_responses
SELECT feed, response_id, listener_id, time_range, fetched_at, landed_at,
       if(json_type(list) = 'ARRAY', json_array_length(list)::INT, NULL) AS entries
FROM (SELECT *, TRY_CAST(payload AS JSON) -> array_path AS list FROM all_responses)
