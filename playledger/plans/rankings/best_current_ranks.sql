-- Each track's smallest current rank in each top list.
SELECT listener_id, time_range, track_id, min(rank) AS current_rank
FROM stored_rankings
WHERE is_current
GROUP BY ALL
