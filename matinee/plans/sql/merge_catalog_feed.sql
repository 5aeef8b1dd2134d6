-- The catalog after the feed.
-- uses: load_catalog, winning_updates
SELECT *, 'base' AS origin, CAST(NULL AS BIGINT) AS update_id
FROM load_catalog ANTI JOIN winning_updates USING (catalog_id)
UNION ALL BY NAME
SELECT *, IF(catalog_id IN (SELECT catalog_id FROM load_catalog), 'updated', 'inserted') AS origin
FROM winning_updates
