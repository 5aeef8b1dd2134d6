-- Every user's three best-voted unseen films in their preferred genres.
-- uses: preferred_genres, genre_charts, user_profiles
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, catalog_id) AS rank,
       catalog_id, score
FROM (SELECT DISTINCT user_id, catalog_id, score FROM preferred_genres JOIN genre_charts USING (genre))
ANTI JOIN user_profiles USING (user_id, catalog_id)
QUALIFY rank <= 3
