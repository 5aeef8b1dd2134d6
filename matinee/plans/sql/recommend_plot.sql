-- The two best unseen films by plot for each target's seeds.
-- uses: target_candidates, plot_points
SELECT target_id, seed_rank, seed_id,
       row_number() OVER (PARTITION BY target_id, seed_id ORDER BY round(score, 9) DESC, catalog_id) AS rank,
       catalog_id, title, score
FROM (
    SELECT target_id, seed_rank, seed_id, catalog_id, title, coalesce(sum(points), 0) AS score
    FROM target_candidates LEFT JOIN plot_points USING (target_id, seed_id, catalog_id)
    GROUP BY ALL
)
QUALIFY rank <= 2
