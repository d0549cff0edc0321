-- uses: described_tracks, flatten_albums
SELECT * EXCLUDE (response_id, position, fetched_at)
FROM flatten_albums SEMI JOIN described_tracks USING (album_id)
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY fetched_at, response_id, position) = 1
