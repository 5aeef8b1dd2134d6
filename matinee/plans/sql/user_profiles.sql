-- Every user's seen films.
-- uses: load_ratings, load_links, load_catalog
SELECT user_id, catalog_id, max(rating) AS rating, title, release_year, director
FROM load_ratings JOIN load_links USING (item_id) JOIN load_catalog USING (catalog_id)
GROUP BY ALL
