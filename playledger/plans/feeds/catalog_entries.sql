-- Every entry with an id in the readable responses of the four catalog feeds.
WITH responses AS (
    SELECT 'track' AS kind, *, TRY_CAST(payload AS JSON) -> '$.tracks' AS list FROM track_responses
    UNION SELECT 'features', *, TRY_CAST(payload AS JSON) FROM feature_responses
    UNION SELECT 'artist', *, TRY_CAST(payload AS JSON) -> '$.artists' FROM artist_responses
    UNION SELECT 'album', *, TRY_CAST(payload AS JSON) -> '$.albums' FROM album_responses
), entries AS (
    SELECT kind, response_id, fetched_at, landed_at, unnest(list -> '$[*]') AS entry,
           generate_subscripts(list -> '$[*]', 1)::INT AS position
    FROM responses
    WHERE json_type(list) = 'ARRAY'
)
SELECT *, entry ->> 'id' AS id, entry ->> 'name' AS name,
       (entry ->> 'popularity')::INT AS popularity
FROM entries
WHERE id IS NOT NULL
