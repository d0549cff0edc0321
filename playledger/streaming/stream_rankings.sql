-- As the batch load, but only for lists that were fetched after all that landed before them.
-- uses: readable_top_lists, fresh_entries
WITH accepted AS (
    SELECT response_id
    FROM readable_top_lists
    QUALIFY fetched_at > coalesce(max(fetched_at) OVER (
        PARTITION BY listener_id, time_range ORDER BY landed_at, response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), '-infinity')
), entries AS (
    SELECT * FROM fresh_entries SEMI JOIN accepted USING (response_id)
), opened AS (
    SELECT listener_id, track_id, rank, time_range, true AS is_current,
           min(fetched_at) AS valid_from, TIMESTAMP '2099-12-31' AS valid_to
    FROM entries ANTI JOIN stored_rankings USING (listener_id, track_id, rank, time_range)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT * FROM stored_rankings
)
SELECT o.listener_id, o.track_id, o.rank, o.time_range,
       o.is_current AND count(e.rank) = 0 AS is_current,
       o.valid_from, coalesce(min(e.fetched_at), o.valid_to) AS valid_to
FROM opened AS o
LEFT JOIN entries AS e
    ON e.listener_id = o.listener_id AND e.time_range = o.time_range AND e.rank = o.rank
    AND e.is_current = o.is_current AND e.fetched_at > o.valid_from AND e.track_id <> o.track_id
GROUP BY o.listener_id, o.track_id, o.rank, o.time_range, o.is_current, o.valid_from, o.valid_to
