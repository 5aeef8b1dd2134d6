-- The genres of every user's seeds.
-- uses: user_seeds, film_genres
SELECT user_id, genre, count(*) AS n_seeds
FROM user_seeds JOIN film_genres ON seed_id = catalog_id
GROUP BY ALL
