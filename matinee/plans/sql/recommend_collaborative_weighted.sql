-- Each target's three best items by the weighted prediction.
-- uses: predicted_ratings, load_titles
SELECT target_id, row_number() OVER (PARTITION BY target_id ORDER BY round(weighted, 9) DESC, item_id) AS rank,
       item_id, title, weighted AS score
FROM predicted_ratings LEFT JOIN load_titles USING (item_id)
WHERE weighted IS NOT NULL
QUALIFY rank <= 3
