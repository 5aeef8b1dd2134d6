-- Public votes against users' ratings, per genre.
-- uses: genre_charts, user_profiles
SELECT genre, count(*) AS n_films, avg(score) AS mean_vote, avg(user_value) AS mean_user,
       avg(abs(score - user_value)) AS mean_gap,
       CASE WHEN count(DISTINCT round(score, 9)) > 1 AND count(DISTINCT round(user_value, 9)) > 1
            THEN corr(score, user_value) END AS correlation
FROM genre_charts
JOIN (SELECT catalog_id, 2 * avg(rating) AS user_value FROM user_profiles GROUP BY ALL) USING (catalog_id)
GROUP BY genre
