SELECT stored_rankings.*, stored_tracks.name AS track_name, stored_artists.name AS artist_name,
       stored_albums.name AS album_name
FROM stored_rankings
LEFT JOIN stored_tracks USING (track_id)
LEFT JOIN stored_artists USING (artist_id)
LEFT JOIN stored_albums USING (album_id)
