SELECT listener_id, time_range, count(*) AS entries, count(t.track_id) AS known_tracks,
       avg(danceability) AS mean_danceability, avg(energy) AS mean_energy,
       avg(valence) AS mean_valence, avg(acousticness) AS mean_acousticness,
       avg(tempo) AS mean_tempo, avg(t.popularity) AS mean_popularity,
       avg(explicit::INT) AS explicit_share, median(year(release_date)) AS median_release_year
FROM stored_rankings
LEFT JOIN stored_tracks AS t USING (track_id)
LEFT JOIN stored_albums USING (album_id)
WHERE is_current
GROUP BY ALL
