WITH now AS (
    SELECT *
    FROM stored_rankings
    WHERE is_current
    QUALIFY rank = min(rank) OVER (PARTITION BY listener_id, time_range, track_id)
), earlier AS (
    SELECT *
    FROM stored_rankings
    WHERE NOT is_current
    QUALIFY row_number() OVER (
        PARTITION BY listener_id, time_range, track_id ORDER BY valid_to DESC, rank
    ) = 1
)
SELECT listener_id, time_range, track_id, now.rank, now.valid_from AS ranked_since,
       earlier.rank AS previous_rank, earlier.valid_to AS previous_until
FROM now LEFT JOIN earlier USING (listener_id, time_range, track_id)
