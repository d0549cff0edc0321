-- uses: ranking_history_with_returns
SELECT * EXCLUDE (version, previous_track_id)
FROM ranking_history_with_returns
QUALIFY version = min(version) OVER (PARTITION BY listener_id, time_range, rank, track_id)
