-- uses: described_tracks, flatten_artists
SELECT * EXCLUDE (response_id, position, fetched_at)
FROM flatten_artists SEMI JOIN described_tracks USING (artist_id)
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at, response_id, position) = 1
