-- The plays that name a track, repeats included.
SELECT * FROM stored_plays WHERE track_id IS NOT NULL
