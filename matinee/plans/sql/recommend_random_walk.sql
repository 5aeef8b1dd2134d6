-- Each target's three unrated items with the most mass after six steps with restarts.
-- uses: targets, load_ratings
WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS degree
    FROM (
        SELECT 'u' || user_id AS node, 'i' || item_id AS neighbor FROM load_ratings
        UNION ALL
        SELECT 'i' || item_id, 'u' || user_id FROM load_ratings
    )
), walk AS (
    SELECT 0 AS step, target_id, 'u' || target_id AS node, CAST(1 AS DOUBLE) AS mass FROM targets
    UNION ALL
    SELECT step + 1, target_id, neighbor, sum(share)
    FROM (
        SELECT step, target_id, neighbor, 0.85 * mass / degree AS share FROM walk JOIN edges USING (node)
        UNION ALL
        SELECT DISTINCT step, target_id, 'u' || target_id, 0.15 FROM walk
    )
    WHERE step < 6
    GROUP BY step, target_id, neighbor
)
SELECT target_id, row_number() OVER (PARTITION BY target_id ORDER BY round(score, 12) DESC, item_id) AS rank,
       item_id, score
FROM (SELECT target_id, node[2:] AS item_id, mass AS score FROM walk WHERE step = 6 AND node LIKE 'i%')
ANTI JOIN (SELECT user_id AS target_id, item_id FROM load_ratings) USING (target_id, item_id)
QUALIFY rank <= 3
