-- uses: poll_entries
SELECT listener_id, track_id, played_utc, count(DISTINCT instant) AS instants
FROM poll_entries
WHERE track_id IS NOT NULL AND instant IS NOT NULL
GROUP BY ALL
