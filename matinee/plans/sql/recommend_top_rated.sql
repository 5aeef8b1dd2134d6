-- Each target's three best-voted unseen films in their preferred genres.
-- uses: top_rated_candidates, load_catalog
SELECT target_id, row_number() OVER (PARTITION BY target_id ORDER BY round(score, 9) DESC, catalog_id) AS rank,
       catalog_id, title, score
FROM top_rated_candidates JOIN load_catalog USING (catalog_id)
QUALIFY rank <= 3
