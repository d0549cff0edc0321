-- uses: staged_snapshot
SELECT * EXCLUDE (response_id)
FROM staged_snapshot ANTI JOIN stored_rankings USING (listener_id, time_range, rank, track_id)
