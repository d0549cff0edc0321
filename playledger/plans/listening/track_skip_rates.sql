-- uses: successive_plays
SELECT track_id, count(*) AS judged_plays, count(*) FILTER (gap * 2000 < duration_ms) AS skips,
       skips / judged_plays AS skip_rate, avg(least(gap * 1000 / duration_ms, 1)) AS mean_heard
FROM successive_plays JOIN stored_tracks USING (track_id)
WHERE gap <= 1800 AND duration_ms > 0
GROUP BY track_id
