-- uses: catalog_entries
SELECT kind, id, response_id, position, name
FROM catalog_entries
WHERE kind <> 'features'
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY fetched_at, response_id, position) = 1
