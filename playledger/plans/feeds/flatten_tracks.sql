-- uses: catalog_entries
SELECT response_id, position, fetched_at, id AS track_id,
       entry ->> '$.artists[0].id' AS artist_id,
       [artist ->> 'id' FOR artist IN from_json(entry -> 'artists', '["JSON"]')] AS artist_ids,
       name,
       (entry ->> 'duration_ms')::INT AS duration_ms,
       (entry ->> 'explicit')::BOOLEAN AS explicit,
       popularity,
       entry ->> '$.album.id' AS album_id
FROM catalog_entries
WHERE kind = 'track'
