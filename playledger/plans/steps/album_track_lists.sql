-- uses: flatten_albums
SELECT album_id, track_ids, (total_tracks - len(track_ids))::INT AS unlisted_tracks
FROM flatten_albums
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY fetched_at, response_id, position) = 1
