-- uses: flatten_recent_plays
WITH pauses AS (
    SELECT *,
           played_utc - lag(played_utc) OVER (PARTITION BY listener_id ORDER BY played_utc) AS pause
    FROM (SELECT DISTINCT listener_id, track_id, played_utc FROM flatten_recent_plays)
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECOND)
                  OVER (PARTITION BY listener_id ORDER BY played_utc) AS session
    FROM pauses
)
SELECT listener_id, min(played_utc) AS first_play_utc, max(played_utc) AS last_play_utc,
       count(*) AS plays
FROM numbered
GROUP BY listener_id, session
