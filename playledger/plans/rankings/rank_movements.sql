-- uses: readable_top_lists, flatten_top_lists
WITH lists AS (
    SELECT response_id, listener_id, time_range, fetched_at, lag(response_id) OVER (
        PARTITION BY listener_id, time_range ORDER BY fetched_at, response_id
    ) AS previous_id
    FROM readable_top_lists
    QUALIFY previous_id IS NOT NULL
), sides AS (
    SELECT lists.*, e.track_id, e.rank
    FROM lists JOIN flatten_top_lists AS e ON e.response_id = lists.response_id
    UNION ALL BY NAME
    SELECT lists.*, e.track_id, e.rank AS previous_rank
    FROM lists JOIN flatten_top_lists AS e ON e.response_id = lists.previous_id
), ranks AS (
    SELECT response_id, listener_id, time_range, fetched_at, track_id,
           min(rank) AS rank, min(previous_rank) AS previous_rank
    FROM sides
    GROUP BY ALL
)
SELECT *, previous_rank - rank AS places_gained,
       CASE WHEN previous_rank IS NULL THEN 'new' WHEN rank IS NULL THEN 'out'
            WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down' ELSE 'same'
       END AS movement
FROM ranks
