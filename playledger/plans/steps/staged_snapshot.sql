-- uses: readable_top_lists, stamped_entries
SELECT *
FROM stamped_entries
WHERE response_id IN (
    SELECT max_by(response_id, (fetched_at, response_id))
    FROM readable_top_lists
    GROUP BY listener_id, time_range
)
