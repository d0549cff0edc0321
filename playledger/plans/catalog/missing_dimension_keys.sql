WITH mentions (link, kind, missing_id) AS (
    SELECT 'play_track', 'track', track_id FROM stored_plays
    UNION ALL SELECT 'ranking_track', 'track', track_id FROM stored_rankings
    UNION ALL SELECT 'album_track', 'track', unnest(list_distinct(track_ids)) FROM stored_albums
    UNION ALL SELECT 'track_artist', 'artist', artist_id FROM stored_tracks
    UNION ALL SELECT 'track_credit', 'artist', unnest(list_distinct(artist_ids)) FROM stored_tracks
    UNION ALL SELECT 'track_album', 'album', album_id FROM stored_tracks
), known (kind, missing_id) AS (
    SELECT 'track', track_id FROM stored_tracks
    UNION ALL SELECT 'artist', artist_id FROM stored_artists
    UNION ALL SELECT 'album', album_id FROM stored_albums
)
SELECT link, missing_id, count(*) AS referring_rows
FROM mentions ANTI JOIN known USING (kind, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
