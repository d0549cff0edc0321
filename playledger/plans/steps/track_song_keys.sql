SELECT track_id, key, key_alpha AS song_key FROM stored_tracks LEFT JOIN song_keys USING (key)
