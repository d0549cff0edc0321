-- uses: catalog_entries
SELECT kind, id, name, popularity, response_id, landed_at
FROM catalog_entries
WHERE CASE kind
    WHEN 'track' THEN id NOT IN (SELECT track_id FROM stored_tracks)
    WHEN 'artist' THEN id NOT IN (SELECT artist_id FROM stored_artists)
    WHEN 'album' THEN id NOT IN (SELECT album_id FROM stored_albums)
END
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY landed_at, response_id, position) = 1
