-- The entries of top lists that were fetched after everything the stored history has of them.
-- uses: flatten_top_lists
WITH stored AS (
    SELECT listener_id, time_range, max(valid_from) AS newest FROM stored_rankings GROUP BY ALL
)
SELECT * EXCLUDE (newest)
FROM flatten_top_lists LEFT JOIN stored USING (listener_id, time_range)
WHERE newest IS NULL OR fetched_at > newest
