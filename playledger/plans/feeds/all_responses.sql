-- The rows of all six feeds, with the place of each feed's array in its payloads.
SELECT 'top_list_responses' AS feed, '$.items' AS array_path, * FROM top_list_responses
UNION ALL BY NAME
SELECT 'play_responses' AS feed, '$.items' AS array_path, * FROM play_responses
UNION ALL BY NAME
SELECT 'track_responses' AS feed, '$.tracks' AS array_path, * FROM track_responses
UNION ALL BY NAME
SELECT 'feature_responses' AS feed, '$' AS array_path, * FROM feature_responses
UNION ALL BY NAME
SELECT 'artist_responses' AS feed, '$.artists' AS array_path, * FROM artist_responses
UNION ALL BY NAME
SELECT 'album_responses' AS feed, '$.albums' AS array_path, * FROM album_responses
