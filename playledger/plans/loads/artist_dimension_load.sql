-- uses: lookup_artists
SELECT * FROM stored_artists
UNION ALL BY NAME
SELECT * FROM lookup_artists ANTI JOIN stored_artists USING (artist_id)
