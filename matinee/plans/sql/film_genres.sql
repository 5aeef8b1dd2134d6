-- Each film under each of its distinct genres.
-- uses: load_catalog
SELECT catalog_id, unnest(list_distinct(genres)) AS genre FROM load_catalog
