-- The number of tokens in each plot that has any.
-- uses: plot_tokens
SELECT catalog_id, count(*) AS n_tokens FROM plot_tokens GROUP BY catalog_id
