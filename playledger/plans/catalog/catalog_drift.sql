-- uses: flatten_tracks, flatten_artists, flatten_albums
WITH versions AS (
    SELECT 'track' AS kind, track_id AS id, fetched_at, response_id, position,
           MAP {'name': name, 'popularity': popularity::VARCHAR,
                'duration_ms': duration_ms::VARCHAR, 'album_id': album_id} AS fields
    FROM (FROM stored_tracks UNION ALL BY NAME FROM flatten_tracks)
    UNION ALL
    SELECT 'artist', artist_id, fetched_at, response_id, position,
           MAP {'name': name, 'popularity': popularity::VARCHAR,
                'genres': if(genres IS NULL, NULL, coalesce(array_to_string(genres, '|'), ''))}
    FROM (FROM stored_artists UNION ALL BY NAME FROM flatten_artists)
    UNION ALL
    SELECT 'album', album_id, fetched_at, response_id, position,
           MAP {'name': name, 'popularity': popularity::VARCHAR,
                'total_tracks': total_tracks::VARCHAR}
    FROM (FROM stored_albums UNION ALL BY NAME FROM flatten_albums)
), latest AS (
    SELECT kind, id, fields
    FROM versions
    WHERE response_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY kind, id ORDER BY fetched_at DESC, response_id DESC, position DESC
    ) = 1
), compared AS (
    SELECT kind, id, unnest(map_keys(latest.fields)) AS field,
           unnest(map_values(versions.fields)) AS stored_value,
           unnest(map_values(latest.fields)) AS latest_value
    FROM versions JOIN latest USING (kind, id)
    WHERE response_id IS NULL
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM latest_value
