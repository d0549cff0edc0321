-- uses: track_plays
WITH plays AS (
    SELECT listener_id, track_id, artist_id, date_trunc('month', played_at)::DATE AS month_start,
           min(played_at) OVER (PARTITION BY listener_id, track_id) >= month_start AS is_new_track,
           min(played_at) OVER (PARTITION BY listener_id, artist_id) >= month_start AS is_new_artist
    FROM track_plays LEFT JOIN stored_tracks USING (track_id)
)
SELECT listener_id, month_start, count(*) AS plays, count(DISTINCT track_id) AS tracks,
       count(DISTINCT track_id) FILTER (is_new_track) AS new_tracks,
       count(DISTINCT artist_id) FILTER (is_new_artist) AS new_artists,
       avg(is_new_track::INT) AS new_play_share
FROM plays
GROUP BY ALL
