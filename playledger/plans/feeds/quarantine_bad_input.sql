-- uses: all_responses, poll_entries
WITH responses AS (
    SELECT DISTINCT feed, response_id, fetched_at, TRY_CAST(payload AS JSON) -> array_path AS list
    FROM all_responses
), entries AS (
    SELECT feed, response_id, fetched_at, unnest(list -> '$[*]') AS entry,
           generate_subscripts(list -> '$[*]', 1)::INT AS position
    FROM responses
    WHERE json_type(list) = 'ARRAY' AND feed <> 'play_responses'
)
SELECT feed, response_id, 0 AS position, fetched_at, 'unreadable' AS reason
FROM responses
WHERE json_type(list) IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT feed, response_id, position, fetched_at, 'no_id' FROM entries WHERE (entry ->> 'id') IS NULL
UNION ALL
SELECT 'play_responses', response_id, position, fetched_at,
       if(track_id IS NULL, 'no_id', 'bad_time')
FROM poll_entries
WHERE track_id IS NULL OR played_utc IS NULL
