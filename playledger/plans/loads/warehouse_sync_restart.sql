-- The top-50 report over the tables that an unbroken run leaves.
-- uses: top_tracks_load, track_dimension_load, artist_dimension_load, album_dimension_load
SELECT r.listener_id, t.name AS track_name, artist.name AS artist_name, album.name AS album_name,
       r.rank, r.time_range, t.duration_ms // 1000 AS duration_s, t.popularity AS track_popularity,
       artist.popularity AS artist_popularity, album.popularity AS album_popularity,
       danceability, energy, loudness, mode, speechiness, acousticness, instrumentalness, liveness,
       tempo, time_signature, valence, key_alpha AS song_key, release_date, genres AS artist_genres
FROM top_tracks_load AS r
LEFT JOIN track_dimension_load AS t ON t.track_id = r.track_id
LEFT JOIN artist_dimension_load AS artist ON artist.artist_id = t.artist_id
LEFT JOIN album_dimension_load AS album ON album.album_id = t.album_id
LEFT JOIN song_keys ON song_keys.key = t.key
WHERE r.is_current
