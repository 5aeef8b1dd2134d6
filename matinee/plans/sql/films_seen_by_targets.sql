-- The catalog rows of the films that some target has seen.
-- uses: targets, load_catalog, user_profiles
SELECT * FROM load_catalog
WHERE catalog_id IN (SELECT catalog_id FROM user_profiles WHERE user_id IN (FROM targets))
