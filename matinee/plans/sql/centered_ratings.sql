-- Every rating less its user's mean.
-- uses: load_ratings, user_rating_stats
SELECT user_id, item_id, rating, IF(abs(rating - mean_rating) < 1e-9, 0, rating - mean_rating) AS deviation
FROM load_ratings JOIN user_rating_stats USING (user_id)
