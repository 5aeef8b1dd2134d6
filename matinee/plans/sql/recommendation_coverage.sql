-- How much of the catalog each strategy names, and how unevenly.
-- uses: recommend_content_all_users, recommend_top_rated_all_users, load_catalog
WITH strategies AS (
    SELECT unnest(['content', 'top_rated']) AS strategy, (SELECT count(*) FROM load_catalog) AS n
), lists AS (
    SELECT 'content' AS strategy, user_id, catalog_id FROM recommend_content_all_users
    UNION ALL
    SELECT 'top_rated', user_id, catalog_id FROM recommend_top_rated_all_users
), exposures AS (
    SELECT strategy, catalog_id, count(user_id) AS exposure
    FROM (FROM strategies, load_catalog) LEFT JOIN lists USING (strategy, catalog_id)
    GROUP BY ALL
), differences AS (
    SELECT strategy, max(a.exposure) AS top, sum(abs(a.exposure - b.exposure)) AS spread
    FROM exposures a JOIN exposures b USING (strategy)
    GROUP BY ALL
)
SELECT strategy, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT catalog_id) AS n_films, n_films / nullif(n, 0) AS coverage,
       top / nullif(n_rows, 0) AS top_share, spread / nullif(2 * n * n_rows, 0) AS gini
FROM strategies LEFT JOIN lists USING (strategy) LEFT JOIN differences USING (strategy)
GROUP BY strategy, n, top, spread
