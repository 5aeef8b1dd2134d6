-- The parts of the content score for each target's seeds and unseen films.
-- uses: target_candidates, content_scores
SELECT target_id, seed_id, catalog_id, year_score, genre_overlap, cast_overlap, same_director,
       all_genres, all_cast, score
FROM target_candidates JOIN content_scores USING (seed_id, catalog_id)
