-- The three best unseen films by content for each target's seeds.
-- uses: target_candidates, content_scores
SELECT target_id, seed_rank, seed_id,
       row_number() OVER (PARTITION BY target_id, seed_id ORDER BY round(score, 9) DESC, catalog_id) AS rank,
       catalog_id, title, score
FROM target_candidates JOIN content_scores USING (seed_id, catalog_id)
QUALIFY rank <= 3
