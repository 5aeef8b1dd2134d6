-- The positive plot scores of each target's seeds and unseen films.
-- uses: plot_points
SELECT target_id, seed_id, catalog_id, sum(points) AS score FROM plot_points WHERE points > 0 GROUP BY ALL
