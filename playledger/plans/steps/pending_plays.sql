-- uses: flatten_recent_plays
SELECT listener_id, track_id, played_at FROM flatten_recent_plays
EXCEPT
SELECT listener_id, track_id, played_at FROM stored_plays
