SELECT * FROM stored_rankings WHERE is_current
