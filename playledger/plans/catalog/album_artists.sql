WITH known AS (
    SELECT listed.album_id, total_tracks, track_id, artist_id AS lead_id, artist_ids,
           count(*) OVER (PARTITION BY listed.album_id) AS known_tracks
    FROM (
        SELECT DISTINCT album_id, total_tracks, unnest(track_ids) AS track_id FROM stored_albums
    ) AS listed
    JOIN stored_tracks USING (track_id)
)
SELECT album_id, artist_id, count(*) AS credited_tracks,
       count(*) FILTER (artist_id = lead_id) AS lead_tracks, known_tracks,
       count(*) = known_tracks AS on_every_track,
       coalesce(known_tracks = total_tracks, false) AS album_complete
FROM (SELECT DISTINCT *, unnest(artist_ids) AS artist_id FROM known)
WHERE artist_id IS NOT NULL
GROUP BY album_id, artist_id, known_tracks, total_tracks
