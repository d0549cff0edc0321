SELECT duration_ms // 1000 AS duration_s, count(*) AS tracks FROM stored_tracks GROUP BY ALL
