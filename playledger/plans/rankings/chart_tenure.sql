-- A stay begins at each interval that no earlier-starting interval of the track reaches.
WITH intervals AS (
    SELECT *, least(valid_to, max(valid_from) OVER ()) AS until
    FROM stored_rankings
    QUALIFY until > valid_from
), entrances AS (
    SELECT DISTINCT listener_id, time_range, track_id, valid_from
    FROM intervals AS i
    ANTI JOIN intervals AS j
        ON i.listener_id = j.listener_id AND i.time_range = j.time_range AND i.track_id = j.track_id
        AND j.valid_from < i.valid_from AND j.until >= i.valid_from
), stays AS (
    SELECT listener_id, time_range, track_id, entrances.valid_from AS entered, min(rank) AS rank,
           (epoch_us(max(until)) - epoch_us(entrances.valid_from)) / 86400e6 AS days
    FROM intervals ASOF JOIN entrances USING (listener_id, time_range, track_id, valid_from)
    GROUP BY listener_id, time_range, track_id, entrances.valid_from
)
SELECT listener_id, time_range, track_id, count(*) AS stays, min(rank) AS best_rank,
       min(entered) AS first_entered, sum(days) AS total_days, max(days) AS longest_days
FROM stays
GROUP BY ALL
