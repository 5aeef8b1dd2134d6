-- Each seed of a target with every film that the target has not seen.
-- uses: targets, user_seeds, load_catalog, user_profiles
SELECT user_id AS target_id, seed_rank, seed_id, catalog_id, title
FROM (
    SELECT user_id, seed_rank, seed_id, catalog_id, load_catalog.title
    FROM user_seeds, load_catalog
    WHERE user_id IN (FROM targets)
)
ANTI JOIN user_profiles USING (user_id, catalog_id)
