-- The three best unseen films by content for every user's seeds.
-- uses: user_seeds, content_scores, user_profiles
SELECT user_id, seed_rank, seed_id,
       row_number() OVER (PARTITION BY user_id, seed_id ORDER BY round(score, 9) DESC, catalog_id) AS rank,
       catalog_id, score
FROM user_seeds JOIN content_scores USING (seed_id) ANTI JOIN user_profiles USING (user_id, catalog_id)
QUALIFY rank <= 3
