SELECT p.listener_id, p.track_id, p.played_at, t.name AS track_name, artist.name AS artist_name,
       album.name AS album_name, t.duration_ms // 1000 AS duration_s,
       t.popularity AS track_popularity, artist.popularity AS artist_popularity,
       album.popularity AS album_popularity,
       danceability, energy, loudness, mode, speechiness, acousticness, instrumentalness, liveness,
       tempo, time_signature, valence, key_alpha AS song_key, release_date, genres AS artist_genres
FROM stored_plays AS p
LEFT JOIN stored_tracks AS t ON t.track_id = p.track_id
LEFT JOIN stored_artists AS artist ON artist.artist_id = t.artist_id
LEFT JOIN stored_albums AS album ON album.album_id = t.album_id
LEFT JOIN song_keys ON song_keys.key = t.key
