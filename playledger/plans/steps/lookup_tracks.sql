-- uses: described_tracks, earliest_features
SELECT * FROM described_tracks LEFT JOIN earliest_features USING (track_id)
