-- The rarity of each seed term among a target's unseen films.
-- uses: held_terms, target_overview
SELECT target_id, seed_id, term, count(*) AS df, n_unseen AS n_docs, log10(n_unseen // count(*)) AS idf
FROM held_terms JOIN target_overview USING (target_id)
GROUP BY target_id, seed_id, term, n_unseen
