-- uses: lookup_albums
SELECT * FROM stored_albums
UNION ALL BY NAME
SELECT * FROM lookup_albums ANTI JOIN stored_albums USING (album_id)
