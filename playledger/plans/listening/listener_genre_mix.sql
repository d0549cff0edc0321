-- uses: track_plays
WITH genres AS (
    SELECT DISTINCT artist_id, trim(lower(unnest(genres)), ' ') AS genre FROM stored_artists
), weights AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY artist_id) AS weight FROM genres WHERE genre <> ''
), mix AS (
    SELECT listener_id, genre, sum(weight) AS weighted_plays
    FROM track_plays JOIN stored_tracks USING (track_id) JOIN weights USING (artist_id)
    GROUP BY ALL
)
SELECT *, weighted_plays / sum(weighted_plays) OVER (PARTITION BY listener_id) AS share,
       share / (sum(weighted_plays) OVER (PARTITION BY genre) / sum(weighted_plays) OVER ()) AS lift
FROM mix
