SELECT date_trunc('month', played_at)::DATE AS month_start, sum(copies)::BIGINT AS rows_read,
       count(track_id) AS rows_kept, count(*) - count(track_id) AS rows_set_aside,
       sum(copies - 1)::BIGINT AS copies_dropped,
       count(DISTINCT listener_id) FILTER (track_id IS NOT NULL) AS listeners
FROM (SELECT *, count(*) AS copies FROM stored_plays GROUP BY ALL)
GROUP BY ALL
