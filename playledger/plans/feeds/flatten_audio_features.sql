-- uses: catalog_entries
SELECT response_id, position, fetched_at, id AS track_id,
       unnest(from_json(entry, '{
           "danceability": "DOUBLE", "energy": "DOUBLE", "key": "INT", "loudness": "DOUBLE",
           "mode": "INT", "speechiness": "DOUBLE", "acousticness": "DOUBLE",
           "instrumentalness": "DOUBLE", "liveness": "DOUBLE", "valence": "DOUBLE",
           "tempo": "DOUBLE", "time_signature": "INT"
       }'))
FROM catalog_entries
WHERE kind = 'features'
