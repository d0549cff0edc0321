-- uses: flatten_recent_plays
SELECT date_trunc('hour', played_utc) AS hour_start, coalesce(artist_id, 'unknown') AS artist_id,
       count(*) AS plays, coalesce(sum(duration_ms), 0)::BIGINT AS duration_ms
FROM (SELECT DISTINCT listener_id, track_id, played_utc FROM flatten_recent_plays)
LEFT JOIN stored_tracks USING (track_id)
GROUP BY ALL
