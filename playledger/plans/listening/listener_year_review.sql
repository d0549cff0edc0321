-- uses: track_plays
WITH plays AS (
    SELECT listener_id, year(played_at)::INT AS play_year, played_at::DATE AS play_date,
           track_id, artist_id, duration_ms,
           count(*) OVER (PARTITION BY listener_id, year(played_at), track_id) AS of_track,
           count(*) OVER (PARTITION BY listener_id, year(played_at), artist_id) AS of_artist,
           count(*) OVER (PARTITION BY listener_id, played_at::DATE) AS of_day
    FROM track_plays LEFT JOIN stored_tracks USING (track_id)
), favourites AS (
    SELECT listener_id, play_year,
           list(track_id ORDER BY of_track DESC, track_id)[:5] AS top_track_ids
    FROM (SELECT DISTINCT listener_id, play_year, track_id, of_track FROM plays)
    GROUP BY ALL
), totals AS (
    SELECT listener_id, play_year, count(*) AS plays, count(DISTINCT track_id) AS tracks,
           count(DISTINCT artist_id) AS artists,
           (coalesce(sum(duration_ms), 0) // 60000)::BIGINT AS minutes,
           first(artist_id ORDER BY of_artist DESC, artist_id)
               FILTER (artist_id IS NOT NULL) AS top_artist_id,
           first(play_date ORDER BY of_day DESC, play_date) AS busiest_date
    FROM plays
    GROUP BY ALL
)
SELECT listener_id, play_year, plays, tracks, artists, minutes, top_track_ids, top_artist_id,
       name AS top_artist_name, busiest_date
FROM totals
JOIN favourites USING (listener_id, play_year)
LEFT JOIN stored_artists ON artist_id = top_artist_id
