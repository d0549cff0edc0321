-- uses: poll_entries
WITH polls AS (
    SELECT response_id, listener_id, fetched_at, count(*) AS size,
           max(max(played_utc)) OVER (
               PARTITION BY listener_id ORDER BY fetched_at, response_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS gap_from,
           min(played_utc) AS gap_to
    FROM poll_entries
    GROUP BY response_id, listener_id, fetched_at
)
SELECT * EXCLUDE (size), date_diff('second', gap_from, gap_to) AS gap_seconds
FROM polls
WHERE size >= 50 AND gap_to > gap_from
