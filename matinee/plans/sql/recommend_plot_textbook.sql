-- The plot lists with counted terms, real division and the whole dictionary.
-- uses: target_candidates, plot_words, load_lemmas, plot_term_index, target_overview
WITH asked AS (
    SELECT DISTINCT catalog_id AS seed_id, coalesce(lemma, token) AS term
    FROM plot_words LEFT JOIN load_lemmas ON form = token
    WHERE NOT is_stop_word
), matched AS (
    SELECT target_id, seed_id, catalog_id,
           term_count * log10(n_unseen / count(*) OVER (PARTITION BY target_id, seed_id, term))
               / n_tokens AS points
    FROM asked JOIN plot_term_index USING (term)
    JOIN target_candidates USING (seed_id, catalog_id) JOIN target_overview USING (target_id)
)
SELECT target_id, seed_rank, seed_id,
       row_number() OVER (PARTITION BY target_id, seed_id ORDER BY round(score, 9) DESC, catalog_id) AS rank,
       catalog_id, title, score
FROM (
    SELECT target_id, seed_rank, seed_id, catalog_id, title, coalesce(sum(points), 0) AS score
    FROM target_candidates LEFT JOIN matched USING (target_id, seed_id, catalog_id)
    GROUP BY ALL
)
QUALIFY rank <= 2
