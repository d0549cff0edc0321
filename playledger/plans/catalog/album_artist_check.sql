-- uses: catalog_entries
WITH albums AS (
    SELECT id AS album_id, entry ->> '$.artists[0].id' AS album_artist_id
    FROM catalog_entries
    WHERE kind = 'album'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, response_id, position) = 1
)
SELECT track_id, album_id, artist_id, album_artist_id,
       CASE WHEN artist_id IS NULL OR album_artist_id IS NULL THEN 'unknown'
            WHEN artist_id = album_artist_id THEN 'match'
            WHEN list_contains(artist_ids, album_artist_id) THEN 'guest'
            ELSE 'other'
       END AS verdict
FROM stored_tracks LEFT JOIN albums USING (album_id)
