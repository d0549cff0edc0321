-- uses: readable_top_lists, flatten_top_lists
SELECT listener_id, time_range, fetched_at, rank, track_id
FROM flatten_top_lists
WHERE rank <= 50 AND response_id IN (
    SELECT max_by(response_id, (fetched_at, response_id))
    FROM readable_top_lists
    WHERE time_range = 'long_term'
    GROUP BY listener_id
)
