WITH names AS (
    SELECT unnest([
        'acousticness', 'danceability', 'duration_ms', 'energy', 'instrumentalness', 'liveness',
        'loudness', 'popularity', 'speechiness', 'tempo', 'valence'
    ]) AS measure
), cells AS (
    SELECT track_id, measure, (to_json(stored_tracks) ->> measure)::DOUBLE AS value
    FROM stored_tracks JOIN names ON (to_json(stored_tracks) ->> measure) IS NOT NULL
)
SELECT x.measure AS column_a, y.measure AS column_b, count(b.value) AS tracks,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
           AS correlation
FROM names AS x
JOIN names AS y ON x.measure < y.measure
LEFT JOIN (cells AS a JOIN cells AS b USING (track_id))
    ON a.measure = x.measure AND b.measure = y.measure
GROUP BY x.measure, y.measure
