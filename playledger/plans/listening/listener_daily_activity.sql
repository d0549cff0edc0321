-- uses: track_plays
WITH active AS (
    SELECT listener_id, played_at::DATE AS play_date, count(*) AS plays, sum(duration_ms) AS heard
    FROM track_plays LEFT JOIN stored_tracks USING (track_id)
    GROUP BY ALL
), calendar AS (
    SELECT listener_id, min(play_date) - 1 AS eve,
           unnest(generate_series(min(play_date), max(play_date), INTERVAL 1 DAY))::DATE
               AS play_date
    FROM active
    GROUP BY listener_id
)
SELECT listener_id, play_date, coalesce(plays, 0) AS plays, coalesce(heard, 0) / 60000 AS minutes,
       coalesce(sum(active.plays) OVER (so_far ROWS 27 PRECEDING), 0)::BIGINT AS plays_28_days,
       (play_date - max(if(active.plays IS NULL, play_date, eve)) OVER so_far)::INT AS streak_days
FROM calendar LEFT JOIN active USING (listener_id, play_date)
WINDOW so_far AS (PARTITION BY listener_id ORDER BY play_date)
