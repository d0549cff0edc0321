-- The earliest description of each track's audio features.
-- uses: flatten_audio_features
SELECT * EXCLUDE (response_id, position, fetched_at)
FROM flatten_audio_features
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at, response_id, position) = 1
