-- uses: best_current_ranks
SELECT listener_id, time_range, rank, track_id, valid_from, stored_tracks.name AS track_name,
       stored_artists.name AS artist_name, current_rank
FROM stored_rankings
LEFT JOIN best_current_ranks USING (listener_id, time_range, track_id)
LEFT JOIN stored_tracks USING (track_id)
LEFT JOIN stored_artists USING (artist_id)
WHERE valid_from <= TIMESTAMP '2024-09-01' AND valid_to > TIMESTAMP '2024-09-01'
