-- uses: track_plays
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS baskets
    FROM (SELECT DISTINCT listener_id, played_at::DATE AS play_date, track_id FROM track_plays)
), pairs AS (
    SELECT a.track_id, b.track_id AS other_track_id, count(*) AS shared_baskets,
           count(*) / (a.baskets + b.baskets - count(*)) AS similarity
    FROM members AS a JOIN members AS b USING (listener_id, play_date)
    WHERE a.track_id <> b.track_id
    GROUP BY a.track_id, b.track_id, a.baskets, b.baskets
)
SELECT track_id, (row_number() OVER best)::INT AS place, other_track_id, shared_baskets, similarity
FROM pairs
WHERE shared_baskets >= 3
WINDOW best AS (PARTITION BY track_id ORDER BY similarity DESC, shared_baskets DESC, other_track_id)
QUALIFY place <= 10
