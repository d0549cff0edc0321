WITH credits AS (
    SELECT DISTINCT track_id, unnest(artist_ids) AS artist_id, artist_ids FROM stored_tracks
)
SELECT track_id, artist_id, list_position(artist_ids, artist_id) AS position,
       position = 1 AS is_primary, stored_artists.artist_id IS NOT NULL AS is_stored,
       name AS artist_name
FROM credits LEFT JOIN stored_artists USING (artist_id)
WHERE artist_id IS NOT NULL
