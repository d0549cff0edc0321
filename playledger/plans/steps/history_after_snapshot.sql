-- uses: rows_to_close, rows_to_open
SELECT *
FROM stored_rankings ANTI JOIN rows_to_close USING (listener_id, time_range, rank, track_id)
UNION ALL SELECT * FROM rows_to_close
UNION ALL SELECT * FROM rows_to_open
