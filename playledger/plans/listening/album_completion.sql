WITH albums AS (
    SELECT album_id, list_distinct(track_ids) AS ids, len(ids)::INT AS listed_tracks
    FROM stored_albums
), heard AS (
    SELECT album_id, listener_id, count(DISTINCT track_id) AS tracks
    FROM (SELECT album_id, unnest(ids) AS track_id FROM albums) JOIN stored_plays USING (track_id)
    GROUP BY ALL
)
SELECT album_id, listed_tracks, count(listener_id) AS listeners,
       count(*) FILTER (tracks = listed_tracks) AS full_listeners,
       avg(tracks / listed_tracks) AS mean_completion
FROM albums LEFT JOIN heard USING (album_id)
WHERE listed_tracks >= 2
GROUP BY ALL
