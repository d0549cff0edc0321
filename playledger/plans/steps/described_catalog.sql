-- uses: flatten_tracks, earliest_features
SELECT * EXCLUDE (response_id, position, fetched_at)
FROM flatten_tracks LEFT JOIN earliest_features USING (track_id)
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at, response_id, position) = 1
