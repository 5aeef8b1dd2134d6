-- Every user's two favorite films.
-- uses: user_profiles
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, catalog_id) AS seed_rank,
       catalog_id AS seed_id, rating, title
FROM user_profiles
QUALIFY seed_rank <= 2
