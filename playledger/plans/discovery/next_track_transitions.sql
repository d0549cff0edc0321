-- uses: track_transitions
SELECT track_id,
       (row_number() OVER (source ORDER BY transitions DESC, next_track_id))::INT AS place,
       next_track_id, transitions, transitions / sum(transitions) OVER source AS probability
FROM track_transitions
WINDOW source AS (PARTITION BY track_id)
QUALIFY place <= 5
