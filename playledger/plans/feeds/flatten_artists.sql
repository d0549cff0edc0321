-- uses: catalog_entries
SELECT response_id, position, fetched_at, id AS artist_id, name,
       from_json(entry -> 'genres', '["VARCHAR"]') AS genres, popularity
FROM catalog_entries
WHERE kind = 'artist'
