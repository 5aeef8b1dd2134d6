-- The places in the content lists that the ratings from December 2024 on change.
-- uses: valid_ratings, load_links, load_catalog, content_scores, recommend_content_all_users
WITH earlier AS (
    SELECT * FROM valid_ratings
    WHERE ts IS NULL OR ts < epoch(TIMESTAMP '2024-12-01')
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
), seen AS (
    SELECT user_id, catalog_id, max(rating) AS rating
    FROM earlier JOIN load_links USING (item_id) JOIN load_catalog USING (catalog_id)
    GROUP BY ALL
), seeds AS (
    SELECT user_id, catalog_id AS seed_id,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, catalog_id) AS seed_rank
    FROM seen
    QUALIFY seed_rank <= 2
), first_lists AS (
    SELECT user_id, seed_rank, seed_id, catalog_id,
           row_number() OVER (PARTITION BY user_id, seed_id ORDER BY round(score, 9) DESC, catalog_id) AS rank
    FROM seeds JOIN content_scores USING (seed_id) ANTI JOIN seen USING (user_id, catalog_id)
    QUALIFY rank <= 3
)
SELECT user_id, seed_rank, rank, o.seed_id AS old_seed_id, o.catalog_id AS old_catalog_id,
       n.seed_id AS new_seed_id, n.catalog_id AS new_catalog_id
FROM first_lists o FULL JOIN recommend_content_all_users n USING (user_id, seed_rank, rank)
WHERE o.seed_id IS DISTINCT FROM n.seed_id OR o.catalog_id IS DISTINCT FROM n.catalog_id
