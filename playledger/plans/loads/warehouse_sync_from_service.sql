-- With the landed catalog responses answering in the place of the service.
-- uses: served_tracks, recent_plays_load, top_tracks_load
SELECT *,
       (SELECT count(*) FROM recent_plays_load AS p WHERE p.track_id = t.track_id) AS plays,
       (SELECT count(*) FROM top_tracks_load AS r WHERE r.track_id = t.track_id AND is_current)
           AS current_rankings
FROM served_tracks AS t
