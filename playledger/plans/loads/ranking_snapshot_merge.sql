-- uses: staged_snapshot
SELECT listener_id, time_range, rank, track_id, entry.valid_from,
       CASE same.is_current WHEN true THEN 'unchanged' WHEN false THEN 'skipped' ELSE 'opened'
       END AS action,
       (
           SELECT min(other.track_id)
           FROM stored_rankings AS other
           WHERE other.listener_id = entry.listener_id AND other.time_range = entry.time_range
             AND other.rank = entry.rank AND other.track_id <> entry.track_id AND other.is_current
       ) AS closed_track_id
FROM staged_snapshot AS entry
LEFT JOIN stored_rankings AS same USING (listener_id, time_range, rank, track_id)
