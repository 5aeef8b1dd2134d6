-- Each item's ten most similar items.
-- uses: load_ratings
WITH normed AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY item_id)) AS norm FROM load_ratings
), pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS overlap,
           sum(a.rating * b.rating) / max(a.norm * b.norm) AS sim
    FROM normed a JOIN normed b USING (user_id)
    WHERE a.item_id <> b.item_id
    GROUP BY ALL
    HAVING sum(a.rating * b.rating) > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(sim, 9) DESC, other_item_id) AS rank,
       other_item_id, overlap, sim
FROM pairs
QUALIFY rank <= 10
