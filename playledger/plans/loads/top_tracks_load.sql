-- A row opens at its track's first entry in a slot, and closes at the next entry of another track.
-- uses: fresh_entries
WITH entries AS (
    SELECT *, dense_rank() OVER (ORDER BY fetched_at, response_id) AS turn FROM fresh_entries
), opened AS (
    SELECT listener_id, track_id, rank, time_range, true AS is_current,
           min(fetched_at) AS valid_from, TIMESTAMP '2099-12-31' AS valid_to, min(turn) AS turn
    FROM entries ANTI JOIN stored_rankings USING (listener_id, track_id, rank, time_range)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT *, 0 AS turn FROM stored_rankings
)
SELECT o.listener_id, o.track_id, o.rank, o.time_range,
       o.is_current AND count(e.turn) = 0 AS is_current,
       o.valid_from, coalesce(min(e.fetched_at), o.valid_to) AS valid_to
FROM opened AS o
LEFT JOIN entries AS e
    ON e.listener_id = o.listener_id AND e.time_range = o.time_range AND e.rank = o.rank
    AND e.is_current = o.is_current AND e.turn > o.turn AND e.track_id <> o.track_id
GROUP BY o.listener_id, o.track_id, o.rank, o.time_range, o.is_current, o.valid_from, o.valid_to
