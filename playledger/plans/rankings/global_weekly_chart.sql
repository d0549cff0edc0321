WITH mondays AS (
    SELECT unnest(generate_series(
        date_trunc('week', min(valid_from))::TIMESTAMP, max(valid_from), INTERVAL 7 DAY
    )) AS monday
    FROM stored_rankings
), votes AS (
    SELECT monday::DATE AS chart_date, time_range, track_id, listener_id, 51 - min(rank) AS points
    FROM mondays JOIN stored_rankings ON valid_from <= monday AND monday < valid_to
    WHERE rank BETWEEN 1 AND 50
    GROUP BY ALL
), totals AS (
    SELECT chart_date, time_range, track_id, sum(points)::BIGINT AS points, count(*) AS listeners
    FROM votes
    GROUP BY ALL
)
SELECT chart_date, time_range, (row_number() OVER chart)::INT AS place, track_id, points, listeners
FROM totals
WINDOW chart AS (PARTITION BY chart_date, time_range ORDER BY points DESC, listeners DESC, track_id)
QUALIFY place <= 50
