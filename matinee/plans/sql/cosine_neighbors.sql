-- Each unrated item's three nearest raters by cosine similarity.
-- uses: unrated_raters, cosine_similarities
SELECT r.*, coalesce(s.sim, 0) AS sim,
       row_number() OVER (
           PARTITION BY target_id, item_id ORDER BY round(coalesce(s.sim, 0), 9) DESC, peer_id) AS neighbor_rank
FROM unrated_raters r LEFT JOIN cosine_similarities s USING (target_id, peer_id)
QUALIFY neighbor_rank <= 3
