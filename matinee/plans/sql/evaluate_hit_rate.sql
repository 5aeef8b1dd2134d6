-- How often the lists made without a user's latest rating name its film.
-- uses: latest_held_out, load_ratings, load_links, load_catalog, content_scores, film_genres, genre_charts
WITH seen AS (
    SELECT user_id, catalog_id, max(rating) AS rating
    FROM load_ratings ANTI JOIN latest_held_out USING (user_id, item_id)
    JOIN load_links USING (item_id) JOIN load_catalog USING (catalog_id)
    WHERE user_id IN (SELECT user_id FROM latest_held_out)
    GROUP BY ALL
), seeds AS (
    SELECT user_id, catalog_id AS seed_id FROM seen
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, catalog_id) <= 2
), offers AS (
    SELECT 'content' AS strategy, user_id, seed_id, catalog_id, score
    FROM seeds JOIN content_scores USING (seed_id)
    UNION ALL
    SELECT DISTINCT 'top_rated', user_id, '', chart.catalog_id, score
    FROM seeds JOIN film_genres ON seed_id = film_genres.catalog_id JOIN genre_charts chart USING (genre)
), lists AS (
    FROM offers ANTI JOIN seen USING (user_id, catalog_id)
    QUALIFY row_number() OVER (
        PARTITION BY strategy, user_id, seed_id ORDER BY round(score, 9) DESC, catalog_id) <= 3
)
SELECT *, n_hits / nullif(n_users, 0) AS hit_rate
FROM (
    SELECT strategy, (SELECT count(*) FROM latest_held_out) AS n_users, count(DISTINCT user_id) AS n_served,
           count(DISTINCT user_id) FILTER (item_id IS NOT NULL) AS n_hits
    FROM unnest(['content', 'top_rated']) s(strategy)
    LEFT JOIN lists USING (strategy)
    LEFT JOIN (FROM latest_held_out JOIN load_links USING (item_id)) USING (user_id, catalog_id)
    GROUP BY strategy
)
