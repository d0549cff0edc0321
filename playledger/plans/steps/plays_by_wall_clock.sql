-- uses: flatten_recent_plays
SELECT listener_id, track_id, played_at, count(DISTINCT played_utc) AS utc_seconds
FROM flatten_recent_plays
GROUP BY ALL
