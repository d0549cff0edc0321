-- The earliest description of each ranked or played track.
-- uses: wanted_track_ids, flatten_tracks
SELECT * EXCLUDE (response_id, position, fetched_at)
FROM flatten_tracks SEMI JOIN wanted_track_ids USING (track_id)
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at, response_id, position) = 1
