-- Each target's three best items by the centered prediction.
-- uses: predicted_ratings, load_titles
SELECT target_id, row_number() OVER (PARTITION BY target_id ORDER BY round(centered, 9) DESC, item_id) AS rank,
       item_id, title, centered AS score
FROM predicted_ratings LEFT JOIN load_titles USING (item_id)
WHERE centered IS NOT NULL
QUALIFY rank <= 3
