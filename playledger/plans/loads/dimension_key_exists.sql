-- uses: flatten_top_lists, poll_entries, flatten_tracks
WITH mentioned (kind, id) AS (
    SELECT 'track', track_id FROM flatten_top_lists
    UNION SELECT 'track', track_id FROM poll_entries
    UNION SELECT 'artist', unnest(artist_ids) FROM flatten_tracks
    UNION SELECT 'album', album_id FROM flatten_tracks
), known (kind, id) AS (
    SELECT 'track', track_id FROM stored_tracks
    UNION SELECT 'artist', artist_id FROM stored_artists
    UNION SELECT 'album', album_id FROM stored_albums
)
SELECT kind, id, known.id IS NOT NULL AS is_stored
FROM mentioned LEFT JOIN known USING (kind, id)
WHERE id IS NOT NULL
