WITH declared AS (
    SELECT 'dim_track' AS table_name, row_number() OVER () AS position, *
    FROM (DESCRIBE stored_tracks)
    UNION ALL SELECT 'dim_artist', row_number() OVER (), * FROM (DESCRIBE stored_artists)
    UNION ALL SELECT 'dim_album', row_number() OVER (), * FROM (DESCRIBE stored_albums)
    UNION ALL SELECT 'fact_recently_played', row_number() OVER (), * FROM (DESCRIBE stored_plays)
    UNION ALL SELECT 'fact_top_50', row_number() OVER (), * FROM (DESCRIBE stored_rankings)
), contents (table_name, content) AS (
    SELECT 'dim_track', to_json(stored_tracks) FROM stored_tracks
    UNION ALL SELECT 'dim_artist', to_json(stored_artists) FROM stored_artists
    UNION ALL SELECT 'dim_album', to_json(stored_albums) FROM stored_albums
    UNION ALL SELECT 'fact_recently_played', to_json(stored_plays) FROM stored_plays
    UNION ALL SELECT 'fact_top_50', to_json(stored_rankings) FROM stored_rankings
), spark_types (column_type, data_type) AS (
    VALUES ('VARCHAR', 'string'), ('INTEGER', 'int'), ('BIGINT', 'bigint'), ('DOUBLE', 'double'),
           ('BOOLEAN', 'boolean'), ('DATE', 'date'), ('TIMESTAMP', 'timestamp_ntz'),
           ('VARCHAR[]', 'array<string>')
)
SELECT table_name, column_name, position::INT AS position, data_type, count(content) AS row_count,
       count(content) - count(content ->> column_name) AS null_count
FROM declared JOIN spark_types USING (column_type) LEFT JOIN contents USING (table_name)
GROUP BY ALL
