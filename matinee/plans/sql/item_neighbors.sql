-- The nearest raters by cosine, with their total weight.
-- uses: cosine_neighbors
SELECT target_id, item_id, neighbor_rank, peer_id, sim, rating,
       sum(abs(sim)) OVER (PARTITION BY target_id, item_id) AS weight
FROM cosine_neighbors
