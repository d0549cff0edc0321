-- Chicago is five hours behind UTC wherever that gives the stored time back, and otherwise six.
-- uses: track_plays
WITH plays AS (
    SELECT *, row_number() OVER () AS play_number, played_at + INTERVAL 5 HOUR AS in_summer,
           if(timezone('America/Chicago', timezone('UTC', in_summer)) = played_at,
              in_summer, in_summer + INTERVAL 1 HOUR) AS played_utc
    FROM track_plays
)
SELECT p.listener_id, p.track_id, played_at, played_utc,
       min(rank) FILTER (time_range = 'short_term') AS short_rank,
       min(rank) FILTER (time_range = 'medium_term') AS medium_rank,
       min(rank) FILTER (time_range = 'long_term') AS long_rank
FROM plays AS p
LEFT JOIN stored_rankings AS r
    ON r.listener_id = p.listener_id AND r.track_id = p.track_id
    AND valid_from <= played_utc AND played_utc < valid_to
GROUP BY play_number, p.listener_id, p.track_id, played_at, played_utc
