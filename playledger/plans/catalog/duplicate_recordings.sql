WITH titled AS (
    SELECT *, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS title
    FROM stored_tracks
    WHERE artist_id IS NOT NULL AND duration_ms IS NOT NULL AND title <> ''
), steps AS (
    SELECT *, duration_ms::BIGINT
              - lag(duration_ms) OVER (PARTITION BY artist_id, title ORDER BY duration_ms) AS step
    FROM titled
), chained AS (
    SELECT *, count(*) FILTER (step > 2000)
                  OVER (PARTITION BY artist_id, title ORDER BY duration_ms) AS chain
    FROM steps
)
SELECT track_id, artist_id, title,
       first(track_id) OVER (recording ORDER BY popularity DESC NULLS LAST, track_id)
           AS canonical_track_id,
       count(*) OVER recording AS group_size
FROM chained
WINDOW recording AS (PARTITION BY artist_id, title, chain)
QUALIFY group_size > 1
