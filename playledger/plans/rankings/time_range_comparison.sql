SELECT listener_id, track_id,
       min(rank) FILTER (time_range = 'short_term') AS short_rank,
       min(rank) FILTER (time_range = 'medium_term') AS medium_rank,
       min(rank) FILTER (time_range = 'long_term') AS long_rank,
       CASE WHEN short_rank IS NULL THEN if(long_rank IS NULL, 'passing', 'fading')
            ELSE if(long_rank IS NULL, 'rising', 'lasting')
       END AS trend
FROM stored_rankings
WHERE is_current AND time_range IN ('short_term', 'medium_term', 'long_term')
GROUP BY listener_id, track_id
