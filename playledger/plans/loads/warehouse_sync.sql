-- uses: top_tracks_load, recent_plays_load
-- uses: track_dimension_load, artist_dimension_load, album_dimension_load
WITH closed AS (
    SELECT 1
    FROM stored_rankings AS old JOIN top_tracks_load AS new
        USING (listener_id, track_id, rank, time_range)
    WHERE old.is_current AND NOT new.is_current
), counts (table_name, rows_before, rows_after) AS (
    VALUES
    ('rankings', (SELECT count(*) FROM stored_rankings), (SELECT count(*) FROM top_tracks_load)),
    ('plays', (SELECT count(*) FROM stored_plays), (SELECT count(*) FROM recent_plays_load)),
    ('tracks', (SELECT count(*) FROM stored_tracks), (SELECT count(*) FROM track_dimension_load)),
    ('artists', (SELECT count(*) FROM stored_artists),
                (SELECT count(*) FROM artist_dimension_load)),
    ('albums', (SELECT count(*) FROM stored_albums), (SELECT count(*) FROM album_dimension_load))
)
SELECT table_name, rows_before, rows_after - rows_before AS rows_added,
       if(table_name = 'rankings', (SELECT count(*) FROM closed), 0) AS rows_closed, rows_after
FROM counts
