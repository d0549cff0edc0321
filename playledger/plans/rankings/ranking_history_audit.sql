WITH timeline AS (
    SELECT *,
           max(valid_to) OVER (
               PARTITION BY listener_id, time_range, rank ORDER BY valid_from, valid_to
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reached,
           count(*) FILTER (is_current)
               OVER (PARTITION BY listener_id, time_range, track_id) AS current_ranks
    FROM stored_rankings
)
SELECT listener_id, time_range, rank, count(*) AS versions,
       count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (valid_from > reached) AS gap_count,
       count(*) FILTER (valid_from < reached) AS overlap_count,
       bool_or(is_current AND current_ranks > 1) AS track_elsewhere
FROM timeline
GROUP BY ALL
HAVING current_rows <> 1 OR gap_count > 0 OR overlap_count > 0 OR track_elsewhere
