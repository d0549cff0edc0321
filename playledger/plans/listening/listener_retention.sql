WITH active AS (
    SELECT DISTINCT listener_id, date_trunc('month', played_at)::DATE AS active_month,
           min(date_trunc('month', played_at)::DATE) OVER (PARTITION BY listener_id) AS cohort_month
    FROM stored_plays
), grid AS (
    SELECT cohort_month, count(DISTINCT listener_id) AS cohort_size,
           unnest(generate_series(
               0, date_diff('month', cohort_month, (SELECT max(active_month) FROM active))
           ))::INT AS months_since
    FROM active
    GROUP BY cohort_month
)
SELECT grid.cohort_month, months_since, cohort_size, count(listener_id) AS active_listeners,
       count(listener_id) / cohort_size AS retention
FROM grid
LEFT JOIN active
    ON active.cohort_month = grid.cohort_month
    AND date_diff('month', active.cohort_month, active_month) = months_since
GROUP BY grid.cohort_month, months_since, cohort_size
