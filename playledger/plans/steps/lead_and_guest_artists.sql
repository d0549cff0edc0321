-- uses: described_tracks
SELECT track_id, artist_id,
       list_filter(artist_ids, lambda id, i:
           i > 1 AND id IS NOT NULL AND list_position(artist_ids, id) = i
       ) AS guest_ids
FROM described_tracks
