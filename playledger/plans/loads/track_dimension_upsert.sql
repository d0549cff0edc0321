-- The stored row counts as the oldest description. arg_max passes over null values.
-- uses: flatten_tracks, flatten_audio_features
WITH descriptions AS (
    SELECT *, TIMESTAMP '-infinity' AS fetched_at, 0 AS response_id, 0 AS position
    FROM stored_tracks
    UNION ALL BY NAME SELECT * FROM flatten_tracks
    UNION ALL BY NAME SELECT * FROM flatten_audio_features
), newest AS (
    SELECT track_id, arg_max(COLUMNS(* EXCLUDE (track_id, moment)), moment)
    FROM (
        SELECT * EXCLUDE (fetched_at, response_id, position),
               (fetched_at, response_id, position) AS moment
        FROM descriptions
    )
    WHERE track_id IN (SELECT track_id FROM stored_tracks UNION SELECT track_id FROM flatten_tracks)
    GROUP BY track_id
), refreshed AS (
    SELECT * REPLACE (artist_ids[1] AS artist_id) FROM newest
), unchanged AS (
    SELECT * FROM refreshed INTERSECT SELECT * FROM stored_tracks
)
SELECT *, CASE WHEN track_id IN (SELECT track_id FROM unchanged) THEN 'unchanged'
               WHEN track_id IN (SELECT track_id FROM stored_tracks) THEN 'updated'
               ELSE 'inserted'
          END AS change
FROM refreshed
