-- Each track keeps a row through its link to itself, which carries nothing.
-- uses: track_plays, track_transitions
WITH RECURSIVE tracks AS (
    SELECT track_id, count(*) OVER () AS track_count,
           track_id NOT IN (SELECT track_id FROM track_transitions) AS is_sink
    FROM track_plays
    GROUP BY track_id
), links AS (
    SELECT track_id, next_track_id,
           transitions / sum(transitions) OVER (PARTITION BY track_id) AS share
    FROM track_transitions
    UNION ALL
    SELECT track_id, track_id, 0 FROM tracks
), scores (iteration, track_id, score) AS (
    SELECT 0, track_id, 1 / track_count FROM tracks
    UNION ALL
    SELECT iteration + 1, next_track_id,
           0.15 / track_count + 0.85 * (sum(score * share) + max(in_sinks) / track_count)
    FROM (
        SELECT *, sum(if(is_sink, score, 0)) OVER () AS in_sinks
        FROM scores JOIN tracks USING (track_id)
    )
    JOIN links USING (track_id)
    WHERE iteration < 20
    GROUP BY iteration, next_track_id, track_count
)
SELECT scores.track_id, score, coalesce(sum(transitions), 0)::BIGINT AS transitions_in
FROM scores LEFT JOIN track_transitions ON next_track_id = scores.track_id
WHERE iteration = 20
GROUP BY ALL
