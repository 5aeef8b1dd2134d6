-- The textbook TF-IDF weight of every term in every plot.
-- uses: plot_tokens, plot_lengths, load_catalog
SELECT *, term_count / n_tokens * log10((SELECT count(*) FROM load_catalog) / df) AS weight
FROM (
    SELECT term, catalog_id, count(*) AS term_count, n_tokens, count(*) OVER (PARTITION BY term) AS df
    FROM plot_tokens JOIN plot_lengths USING (catalog_id)
    WHERE term <> ''
    GROUP BY term, catalog_id, n_tokens
)
