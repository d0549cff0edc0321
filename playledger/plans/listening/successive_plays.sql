-- Each play with the listener's next one and the seconds until it.
-- uses: track_plays
SELECT *, lead(track_id) OVER in_order AS next_track_id,
       date_diff('second', played_at, lead(played_at) OVER in_order) AS gap
FROM track_plays
WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_at, track_id)
