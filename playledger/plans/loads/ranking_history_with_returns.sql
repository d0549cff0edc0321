-- uses: flatten_top_lists
WITH changes AS (
    SELECT *, lag(track_id) OVER (
        PARTITION BY listener_id, time_range, rank ORDER BY fetched_at, response_id
    ) AS previous_track_id
    FROM flatten_top_lists
    QUALIFY previous_track_id IS DISTINCT FROM track_id
)
SELECT listener_id, track_id, rank, time_range, lead(fetched_at) OVER slot IS NULL AS is_current,
       fetched_at AS valid_from, lead(fetched_at, 1, TIMESTAMP '2099-12-31') OVER slot AS valid_to,
       (row_number() OVER slot)::INT AS version, previous_track_id
FROM changes
WINDOW slot AS (PARTITION BY listener_id, time_range, rank ORDER BY fetched_at, response_id)
