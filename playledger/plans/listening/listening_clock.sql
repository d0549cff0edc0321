-- uses: track_plays
SELECT (hours // 24 + 1)::INT AS weekday, (hours % 24)::INT AS hour_of_day,
       count(played_at) AS plays, count(DISTINCT listener_id) AS listeners,
       count(played_at) / nullif((SELECT count(*) FROM track_plays), 0) AS play_share,
       avg(energy) AS mean_energy, avg(valence) AS mean_valence, avg(tempo) AS mean_tempo
FROM range(168) AS week(hours)
LEFT JOIN track_plays ON hours = (isodow(played_at) - 1) * 24 + hour(played_at)
LEFT JOIN stored_tracks USING (track_id)
GROUP BY hours
