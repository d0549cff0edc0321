-- Ids spread along links until no artist can reach a smaller one.
-- uses: artist_links
WITH RECURSIVE reach (artist_id, group_id) AS (
    SELECT artist_id, min(other_id) FROM artist_links GROUP BY artist_id
    UNION
    SELECT other_id, group_id
    FROM reach JOIN artist_links USING (artist_id)
    WHERE group_id < other_id
), grouped AS (
    SELECT artist_id, min(group_id) AS group_id FROM reach GROUP BY artist_id
)
SELECT artist_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(*) - 1 AS collaborators
FROM grouped JOIN artist_links USING (artist_id)
GROUP BY artist_id, group_id
