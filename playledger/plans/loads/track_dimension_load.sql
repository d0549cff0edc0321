-- uses: lookup_tracks
SELECT * FROM stored_tracks
UNION ALL BY NAME
SELECT * FROM lookup_tracks ANTI JOIN stored_tracks USING (track_id)
