-- Each target's three best items by each method, with Pearson similarity.
-- uses: pearson_predictions, load_titles
SELECT target_id, method,
       row_number() OVER (PARTITION BY target_id, method ORDER BY round(score, 9) DESC, item_id) AS rank,
       item_id, title, score
FROM (FROM pearson_predictions UNPIVOT (score FOR method IN (mean_rating, mean_similarity, weighted, centered)))
LEFT JOIN load_titles USING (item_id)
QUALIFY rank <= 3
