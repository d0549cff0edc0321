-- How often each track is directly followed by each other track.
-- uses: successive_plays
SELECT track_id, next_track_id, count(*) AS transitions
FROM successive_plays
WHERE gap <= 1800 AND next_track_id <> track_id
GROUP BY ALL
