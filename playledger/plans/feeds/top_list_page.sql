-- uses: flatten_top_lists
SELECT response_id, listener_id, time_range, fetched_at, rank - 10 AS rank, track_id
FROM flatten_top_lists AS entries
WHERE time_range = 'long_term' AND entries.rank BETWEEN 11 AND 30
