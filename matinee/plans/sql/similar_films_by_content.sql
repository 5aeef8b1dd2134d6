-- The three closest other films to every film.
-- uses: content_scores
SELECT seed_id, row_number() OVER (PARTITION BY seed_id ORDER BY round(score, 9) DESC, catalog_id) AS rank,
       catalog_id, score
FROM content_scores
WHERE seed_id <> catalog_id
QUALIFY rank <= 3
