-- uses: track_plays
WITH pauses AS (
    SELECT *, played_at - lag(played_at) OVER (PARTITION BY listener_id ORDER BY played_at) AS pause
    FROM track_plays
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > INTERVAL 1800 SECOND)
                      OVER (PARTITION BY listener_id ORDER BY played_at) AS session
    FROM pauses
)
SELECT listener_id, session::INT AS session_number, min(played_at) AS first_play,
       max(played_at) AS last_play,
       first(track_id ORDER BY played_at, track_id) AS opening_track_id,
       count(*) AS plays, count(DISTINCT track_id) AS tracks, count(DISTINCT artist_id) AS artists,
       avg(energy) AS mean_energy
FROM numbered LEFT JOIN stored_tracks USING (track_id)
GROUP BY ALL
