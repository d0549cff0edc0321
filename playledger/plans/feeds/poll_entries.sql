-- Every entry of every readable poll. The instant is null unless the time is valid.
-- uses: readable_polls
WITH entries AS (
    SELECT response_id, listener_id, fetched_at, unnest(entries) AS entry,
           generate_subscripts(entries, 1)::INT AS position
    FROM readable_polls
), texts AS (
    SELECT * EXCLUDE (entry), entry ->> '$.track.id' AS track_id, entry ->> 'played_at' AS time_text
    FROM entries
)
SELECT *,
       CASE WHEN NOT starts_with(time_text, '0000') AND regexp_full_match(
                time_text,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN timezone('UTC', TRY_CAST(time_text AS TIMESTAMPTZ))
       END AS instant,
       date_trunc('second', instant) AS played_utc
FROM texts
