-- uses: artist_links
WITH RECURSIVE hub AS (
    SELECT artist_id FROM artist_links GROUP BY artist_id ORDER BY count(*) DESC, artist_id LIMIT 1
), reached (artist_id, hops, via_artist_id) USING KEY (artist_id) AS (
    SELECT artist_id, 0, NULL::VARCHAR FROM hub
    UNION ALL
    SELECT other_id, min(hops) + 1, min(artist_id)
    FROM reached JOIN artist_links USING (artist_id)
    WHERE other_id NOT IN (SELECT artist_id FROM recurring.reached)
    GROUP BY other_id
)
SELECT artist_id, (SELECT artist_id FROM hub) AS hub_id, hops, via_artist_id
FROM (SELECT DISTINCT artist_id FROM artist_links) LEFT JOIN reached USING (artist_id)
