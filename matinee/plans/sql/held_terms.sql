-- The terms of a target's seed that each unseen film holds, by that seed's dictionary.
-- uses: target_candidates, plot_tokens, own_lemmas, plot_query_terms
SELECT DISTINCT *
FROM (
    SELECT target_id, seed_id, catalog_id, coalesce(lemma, token) AS term
    FROM target_candidates JOIN plot_tokens USING (catalog_id) LEFT JOIN own_lemmas USING (seed_id, token)
)
SEMI JOIN (SELECT catalog_id AS seed_id, term FROM plot_query_terms) USING (seed_id, term)
