-- uses: stream_plays, stream_rankings, served_tracks
WITH facts AS (
    SELECT 'play' AS fact, * FROM stream_plays
    UNION ALL BY NAME
    SELECT 'ranking' AS fact, *
    FROM stream_rankings ANTI JOIN stored_rankings USING (listener_id, track_id, rank, time_range)
)
SELECT fact, listener_id, track_id, played_at, time_range, rank, is_current, valid_from, valid_to,
       track_name, artist_name, album_name, energy, tempo
FROM facts LEFT JOIN served_tracks USING (track_id)
