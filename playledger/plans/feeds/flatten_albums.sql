-- uses: catalog_entries
SELECT response_id, position, fetched_at, id AS album_id, name, popularity,
       CASE WHEN regexp_full_match(released, '\d{4}(-\d\d){0,2}') AND released NOT LIKE '0000%'
            THEN TRY_CAST(left(released || '-01-01', 10) AS DATE)
       END AS release_date,
       (entry ->> 'total_tracks')::INT AS total_tracks,
       [item ->> 'id' FOR item IN from_json(entry -> '$.tracks.items', '["JSON"]')] AS track_ids
FROM (SELECT *, entry ->> 'release_date' AS released FROM catalog_entries WHERE kind = 'album')
