-- Every user's three best items among those that their rated items propose.
-- uses: load_ratings, similar_items_by_ratings
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank,
       item_id, n_sources, score
FROM (
    SELECT user_id, other_item_id AS item_id, count(*) AS n_sources, sum(sim * rating) AS score
    FROM load_ratings JOIN similar_items_by_ratings USING (item_id)
    GROUP BY user_id, other_item_id
)
ANTI JOIN load_ratings USING (user_id, item_id)
QUALIFY rank <= 3
