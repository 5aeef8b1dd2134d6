-- Every rating, marked by whether a target gave it.
-- uses: load_ratings, targets
SELECT user_id, item_id, rating, IF(user_id IN (FROM targets), 'own', 'others') AS side
FROM load_ratings
