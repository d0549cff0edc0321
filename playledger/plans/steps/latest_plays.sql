-- uses: readable_polls, flatten_recent_plays
SELECT listener_id, position, track_id, played_at
FROM flatten_recent_plays
WHERE position <= 50 AND response_id IN (
    SELECT max_by(response_id, (fetched_at, response_id)) FROM readable_polls GROUP BY listener_id
)
