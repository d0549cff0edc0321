-- uses: fresh_entries
SELECT listener_id, track_id, rank, time_range, is_current, fetched_at AS valid_from,
       TIMESTAMP '2099-12-31' AS valid_to, response_id
FROM fresh_entries
