-- The well-voted unseen films in each target's preferred genres.
-- uses: targets, preferred_genres, genre_charts, user_profiles
SELECT user_id AS target_id, catalog_id, score, count(*) AS n_genres
FROM preferred_genres JOIN genre_charts USING (genre) ANTI JOIN user_profiles USING (user_id, catalog_id)
WHERE user_id IN (FROM targets)
GROUP BY ALL
