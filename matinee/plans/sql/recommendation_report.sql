-- The film lines of every target's report.
-- uses: recommend_all, load_catalog, load_titles
SELECT target_id,
       row_number() OVER (
           PARTITION BY target_id
           ORDER BY list_position(['content', 'plot', 'collaborative', 'top_rated'], strategy), seed_rank, rank
       ) AS line_no,
       strategy,
       IF(strategy = 'plot', upper(replace(seed.title, 'ß', 'SS')), NULL) AS seed_label,
       IF(strategy = 'collaborative', t.display_title, r.title) AS display_title
FROM recommend_all r
LEFT JOIN load_catalog seed ON seed.catalog_id = r.seed_id
LEFT JOIN load_titles t USING (item_id)
