-- Every ordered pair of artists who share a track, including each artist with themselves.
-- uses: track_artist_bridge
SELECT DISTINCT a.artist_id, b.artist_id AS other_id
FROM track_artist_bridge AS a JOIN track_artist_bridge AS b USING (track_id)
