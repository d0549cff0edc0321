-- uses: poll_entries
SELECT response_id, position, time_text, instant
FROM poll_entries
WHERE track_id IS NOT NULL
