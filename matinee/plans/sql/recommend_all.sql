-- The four lists of every target.
-- uses: recommend_content, recommend_plot, recommend_collaborative, recommend_top_rated
SELECT target_id, strategy, coalesce(seed_rank, 0) AS seed_rank, seed_id, rank, item_id, catalog_id,
       title, score
FROM (
    SELECT *, 'content' AS strategy FROM recommend_content
    UNION ALL BY NAME
    SELECT *, 'plot' AS strategy FROM recommend_plot
    UNION ALL BY NAME
    SELECT *, 'collaborative' AS strategy FROM recommend_collaborative
    UNION ALL BY NAME
    SELECT *, 'top_rated' AS strategy FROM recommend_top_rated
)
