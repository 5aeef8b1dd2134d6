-- Films joined by chains of mutual listings.
-- uses: load_catalog, similar_films_by_content
WITH RECURSIVE ties AS (
    SELECT a.seed_id AS one, a.catalog_id AS other
    FROM similar_films_by_content a
    JOIN similar_films_by_content b ON a.seed_id = b.catalog_id AND a.catalog_id = b.seed_id
), reached AS (
    SELECT catalog_id, catalog_id AS relative FROM load_catalog
    UNION
    SELECT catalog_id, other FROM reached JOIN ties ON relative = one
)
SELECT catalog_id, min(relative) AS family_id, count(*) AS n_films FROM reached GROUP BY catalog_id
