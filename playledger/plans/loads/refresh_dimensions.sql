-- uses: lookup_tracks, lookup_artists, lookup_albums
SELECT 'track' AS kind, track_id AS id, name
FROM lookup_tracks ANTI JOIN stored_tracks USING (track_id)
UNION ALL
SELECT 'artist', artist_id, name FROM lookup_artists ANTI JOIN stored_artists USING (artist_id)
UNION ALL
SELECT 'album', album_id, name FROM lookup_albums ANTI JOIN stored_albums USING (album_id)
