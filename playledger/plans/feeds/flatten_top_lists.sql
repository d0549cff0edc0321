-- uses: readable_top_lists
WITH entries AS (
    SELECT response_id, listener_id, time_range, fetched_at,
           generate_subscripts(entries, 1)::INT AS rank, unnest(entries) ->> 'id' AS track_id
    FROM readable_top_lists
)
SELECT *, true AS is_current FROM entries WHERE track_id IS NOT NULL
