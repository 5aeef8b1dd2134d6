-- The four predictions from the nearest raters by Pearson similarity.
-- uses: pearson_neighbors
SELECT target_id, item_id, count(*) AS n_neighbors, avg(rating) AS mean_rating, avg(sim) AS mean_similarity,
       sum(sim * rating) / nullif(sum(abs(sim)), 0) AS weighted,
       target_mean + sum(sim * (rating - peer_mean)) / nullif(sum(abs(sim)), 0) AS centered
FROM pearson_neighbors
GROUP BY target_id, item_id, target_mean
