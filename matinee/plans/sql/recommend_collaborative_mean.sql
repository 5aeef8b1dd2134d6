-- Each target's three best items by the two plain means.
-- uses: predicted_ratings, load_titles
SELECT target_id, method,
       row_number() OVER (PARTITION BY target_id, method ORDER BY round(score, 9) DESC, item_id) AS rank,
       item_id, title, score
FROM (FROM predicted_ratings UNPIVOT (score FOR method IN (mean_rating, mean_similarity)))
LEFT JOIN load_titles USING (item_id)
QUALIFY rank <= 3
