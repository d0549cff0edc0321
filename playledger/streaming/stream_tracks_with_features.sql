-- uses: flatten_tracks, flatten_audio_features
SELECT t.response_id, t.position, t.fetched_at, t.track_id, t.name,
       f.response_id AS feature_response_id,
       f.* EXCLUDE (response_id, position, fetched_at, track_id)
FROM flatten_tracks AS t
LEFT JOIN flatten_audio_features AS f
    ON f.track_id = t.track_id
    AND f.fetched_at BETWEEN t.fetched_at AND t.fetched_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY t.response_id, t.position ORDER BY f.fetched_at, f.response_id, f.position
) = 1
