-- uses: earliest_features, wanted_track_ids
SELECT * FROM earliest_features SEMI JOIN wanted_track_ids USING (track_id)
