-- For each target with a rating, all ratings of the items that the target has not rated.
-- uses: targets, user_rating_stats, load_ratings
SELECT *
FROM (
    SELECT t.user_id AS target_id, t.mean_rating AS target_mean, r.item_id, r.user_id AS peer_id,
           r.rating, p.mean_rating AS peer_mean
    FROM user_rating_stats t, load_ratings r JOIN user_rating_stats p ON p.user_id = r.user_id
    WHERE t.user_id IN (FROM targets)
)
ANTI JOIN (SELECT user_id AS target_id, item_id FROM load_ratings) USING (target_id, item_id)
