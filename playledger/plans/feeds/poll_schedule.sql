-- Chicago is five hours behind UTC wherever that gives the stored time back, and otherwise six.
WITH plays AS (
    SELECT listener_id, played_at + INTERVAL 5 HOUR AS in_summer,
           epoch(if(timezone('America/Chicago', timezone('UTC', in_summer)) = played_at,
                    in_summer, in_summer + INTERVAL 1 HOUR)) AS second,
           unnest([1, 2, 4, 8, 24, 168]) AS hours
    FROM stored_plays
), stretches AS (
    SELECT listener_id, hours, count(*) OVER (
        PARTITION BY listener_id, hours ORDER BY second
        RANGE BETWEEN CURRENT ROW AND 3600 * hours - 1 FOLLOWING
    ) AS plays
    FROM plays
), peaks AS (
    SELECT listener_id, hours, max(plays) AS peak FROM stretches GROUP BY ALL
)
SELECT listener_id, max(hours) AS poll_every_hours, max_by(peak, hours) AS peak_plays
FROM peaks
WHERE peak <= 50 OR hours = 1
GROUP BY listener_id
