-- uses: all_responses, quarantine_bad_input
WITH responses AS (
    SELECT feed, response_id, fetched_at, TRY_CAST(payload AS JSON) -> array_path AS list,
           date_sub('second', fetched_at, landed_at) AS delay, count(*) AS copies
    FROM all_responses
    GROUP BY ALL
), faults AS (
    SELECT feed, response_id, bool_or(reason = 'unreadable') AS is_unreadable,
           count(*) FILTER (position > 0) AS rejected
    FROM quarantine_bad_input
    GROUP BY ALL
)
SELECT feed, fetched_at::DATE AS fetched_date, count(*) AS responses,
       sum(copies - 1)::BIGINT AS repeats, count(*) FILTER (delay > 3600) AS late,
       max(delay) AS longest_delay_seconds, count(*) FILTER (is_unreadable) AS unreadable,
       coalesce(sum(json_array_length(list)), 0)::BIGINT AS entries,
       coalesce(sum(rejected), 0)::BIGINT AS rejected_entries
FROM responses LEFT JOIN faults USING (feed, response_id)
GROUP BY ALL
