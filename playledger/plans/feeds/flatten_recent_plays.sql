-- uses: poll_entries
SELECT response_id, position, fetched_at, listener_id, track_id, played_utc,
       timezone('America/Chicago', timezone('UTC', played_utc)) AS played_at
FROM poll_entries
WHERE track_id IS NOT NULL AND played_utc IS NOT NULL
