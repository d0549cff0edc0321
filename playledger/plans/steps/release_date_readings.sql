-- uses: catalog_entries, flatten_albums
SELECT entry ->> 'release_date' AS date_text, count(DISTINCT id) AS albums, release_date
FROM catalog_entries JOIN flatten_albums USING (response_id, position)
WHERE kind = 'album'
GROUP BY ALL
