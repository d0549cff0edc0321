-- uses: track_plays
WITH weekly AS (
    SELECT date_trunc('week', played_at)::DATE AS week_start, track_id,
           count(DISTINCT listener_id) AS listeners, count(*) AS plays
    FROM track_plays
    GROUP BY ALL
), gains AS (
    SELECT this.*, coalesce(earlier.listeners, 0) AS previous_listeners,
           this.listeners - previous_listeners AS gain
    FROM weekly AS this
    LEFT JOIN weekly AS earlier
        ON earlier.track_id = this.track_id AND earlier.week_start = this.week_start - 7
)
SELECT week_start, (row_number() OVER chart)::INT AS place, track_id, name AS track_name,
       listeners, previous_listeners, gain, plays
FROM gains LEFT JOIN stored_tracks USING (track_id)
WHERE gain > 0 AND week_start > (SELECT min(week_start) FROM weekly)
WINDOW chart AS (PARTITION BY week_start ORDER BY gain DESC, plays DESC, track_id)
QUALIFY place <= 50
