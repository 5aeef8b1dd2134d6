-- The positive parts of each content and plot score.
-- uses: recommend_content, recommend_plot, content_scores, shared_entries, load_catalog, plot_points
WITH listed AS (
    FROM recommend_content JOIN content_scores USING (seed_id, catalog_id) JOIN load_catalog USING (catalog_id)
)
SELECT *
FROM (
    SELECT target_id, 'content' AS strategy, seed_id, catalog_id, 'year' AS kind, '' AS detail,
           year_score AS points
    FROM listed
    UNION ALL
    SELECT target_id, 'content', seed_id, catalog_id, 'director', director, 1 FROM listed WHERE same_director
    UNION ALL
    SELECT target_id, 'content', seed_id, catalog_id, 'bonus', '', bonus FROM listed
    UNION ALL
    SELECT target_id, 'content', seed_id, catalog_id, kind, entry, shared
    FROM recommend_content JOIN shared_entries USING (seed_id, catalog_id)
    UNION ALL
    SELECT target_id, 'plot', seed_id, catalog_id, 'term', term, points
    FROM recommend_plot JOIN plot_points USING (target_id, seed_id, catalog_id)
)
WHERE points > 0
