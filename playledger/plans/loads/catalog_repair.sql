-- With the landed catalog responses answering in the place of the service.
-- uses: missing_dimension_keys, described_catalog, winning_descriptions
WITH tracks AS (
    SELECT * FROM stored_tracks
    UNION ALL BY NAME
    SELECT * FROM described_catalog
    WHERE track_id IN (SELECT missing_id FROM missing_dimension_keys WHERE suffix(link, '_track'))
), wanted (kind, id) AS (
    SELECT 'track', track_id FROM tracks
    UNION SELECT 'artist', artist_id FROM tracks
    UNION SELECT 'artist', unnest(artist_ids) FROM tracks
    UNION SELECT 'album', album_id FROM tracks
    EXCEPT SELECT 'track', track_id FROM stored_tracks
    EXCEPT SELECT 'artist', artist_id FROM stored_artists
    EXCEPT SELECT 'album', album_id FROM stored_albums
)
SELECT kind, id, name FROM winning_descriptions SEMI JOIN wanted USING (kind, id)
