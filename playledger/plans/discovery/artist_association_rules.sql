WITH members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY listener_id, played_at::DATE) AS basket, artist_id
    FROM stored_plays JOIN stored_tracks USING (track_id)
    WHERE artist_id IS NOT NULL
), premises AS (
    SELECT basket, a.artist_id AS low, b.artist_id AS high,
           count(*) OVER (PARTITION BY a.artist_id, b.artist_id) AS support
    FROM members AS a JOIN members AS b USING (basket)
    WHERE a.artist_id <= b.artist_id
    QUALIFY support >= 20
), rules AS (
    SELECT if(low = high, low, low || ',' || high) AS if_artist_ids, artist_id,
           count(*) AS baskets, count(*) / support AS confidence
    FROM premises JOIN members USING (basket)
    WHERE artist_id NOT IN (low, high)
    GROUP BY low, high, artist_id, support
), shares AS (
    SELECT artist_id, count(*) / (SELECT max(basket) FROM members) AS share
    FROM members
    GROUP BY artist_id
)
SELECT if_artist_ids, artist_id AS then_artist_id, baskets, confidence, confidence / share AS lift
FROM rules JOIN shares USING (artist_id)
WHERE baskets >= 20 AND confidence >= 0.5
