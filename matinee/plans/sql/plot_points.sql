-- What each held term adds to a plot score.
-- uses: held_terms, seed_term_weights, plot_lengths
SELECT target_id, seed_id, catalog_id, term, idf / n_tokens AS points
FROM held_terms JOIN seed_term_weights USING (target_id, seed_id, term) JOIN plot_lengths USING (catalog_id)
