-- uses: pending_plays
SELECT * FROM stored_plays UNION ALL BY NAME SELECT * FROM pending_plays
