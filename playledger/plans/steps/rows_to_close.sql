-- uses: staged_snapshot
SELECT old.* REPLACE (false AS is_current, entry.valid_from AS valid_to)
FROM stored_rankings AS old JOIN staged_snapshot AS entry USING (listener_id, time_range, rank)
WHERE old.is_current AND old.track_id <> entry.track_id
