WITH entries AS (
    SELECT listener_id, track_id, time_range AS period, coalesce(key_alpha, 'unknown') AS tonic,
           CASE mode WHEN 1 THEN 'major' WHEN 0 THEN 'minor' ELSE 'unknown' END AS scale
    FROM stored_rankings LEFT JOIN stored_tracks USING (track_id) LEFT JOIN song_keys USING (key)
    WHERE is_current
)
SELECT coalesce(period, 'all') AS time_range, coalesce(tonic, 'all') AS song_key,
       coalesce(scale, 'all') AS mode_name, count(*) AS entries,
       count(DISTINCT listener_id) AS listeners, count(DISTINCT track_id) AS tracks
FROM entries
GROUP BY CUBE (period, tonic, scale)
HAVING count(*) > 0
