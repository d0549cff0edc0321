-- uses: track_plays, best_current_ranks
WITH counts AS (
    SELECT listener_id, time_range, track_id, count(*) AS plays, max(played_at) AS last_played
    FROM (SELECT *, max(played_at) OVER () AS latest FROM track_plays)
    JOIN (
        VALUES ('short_term', 28), ('medium_term', 182), ('long_term', NULL)
    ) AS ranges(time_range, days)
        ON days IS NULL OR played_at > latest - to_days(days)
    GROUP BY ALL
)
SELECT listener_id, time_range, (row_number() OVER list)::INT AS rank, track_id, plays, last_played,
       current_rank AS service_rank
FROM counts LEFT JOIN best_current_ranks USING (listener_id, time_range, track_id)
WINDOW list AS (
    PARTITION BY listener_id, time_range ORDER BY plays DESC, last_played DESC, track_id
)
QUALIFY rank <= 50
