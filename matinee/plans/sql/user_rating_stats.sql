-- Every user's count, mean and norm.
-- uses: load_ratings
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, sqrt(sum(rating * rating)) AS norm
FROM load_ratings
GROUP BY user_id
