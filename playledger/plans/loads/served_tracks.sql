-- Each ranked or played track as it stands once all that was missing has been asked for.
-- uses: wanted_track_ids, track_dimension_load, winning_descriptions
WITH stored (kind, id, name) AS (
    SELECT 'artist', artist_id, name FROM stored_artists
    UNION ALL SELECT 'album', album_id, name FROM stored_albums
), names AS (
    SELECT * FROM stored
    UNION ALL SELECT kind, id, name FROM winning_descriptions ANTI JOIN stored USING (kind, id)
)
SELECT w.track_id,
       CASE WHEN w.track_id IN (SELECT track_id FROM stored_tracks) THEN 'stored'
            WHEN t.track_id IS NOT NULL THEN 'fetched' ELSE 'unknown' END AS origin,
       t.name AS track_name, artist.name AS artist_name, album.name AS album_name, energy, tempo
FROM wanted_track_ids AS w
LEFT JOIN track_dimension_load AS t ON t.track_id = w.track_id
LEFT JOIN names AS artist ON artist.kind = 'artist' AND artist.id = t.artist_id
LEFT JOIN names AS album ON album.kind = 'album' AND album.id = t.album_id
