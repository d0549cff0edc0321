-- uses: flatten_top_lists, flatten_recent_plays
SELECT track_id FROM flatten_top_lists UNION SELECT track_id FROM flatten_recent_plays
