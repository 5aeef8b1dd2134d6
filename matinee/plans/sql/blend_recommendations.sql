-- One list per target, by the sum of reciprocal ranks.
-- uses: recommend_all, load_links, load_catalog, user_profiles
WITH named AS (
    SELECT target_id, strategy, rank, coalesce(r.catalog_id, (
        SELECT min(l.catalog_id)
        FROM load_links l JOIN load_catalog USING (catalog_id)
        WHERE l.item_id = r.item_id
          AND l.catalog_id NOT IN (SELECT catalog_id FROM user_profiles WHERE user_id = r.target_id)
    )) AS catalog_id
    FROM recommend_all r
)
SELECT target_id, row_number() OVER (PARTITION BY target_id ORDER BY round(score, 9) DESC, catalog_id) AS rank,
       catalog_id, title, n_strategies, score
FROM (
    SELECT target_id, catalog_id, count(DISTINCT strategy) AS n_strategies, sum(1 / rank) AS score
    FROM named
    GROUP BY ALL
)
JOIN load_catalog USING (catalog_id)
