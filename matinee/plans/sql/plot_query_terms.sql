-- Each film's search terms.
-- uses: plot_words, own_lemmas
SELECT DISTINCT catalog_id, coalesce(lemma, w.token) AS term
FROM plot_words w LEFT JOIN own_lemmas l ON seed_id = catalog_id AND l.token = w.token
WHERE NOT is_stop_word AND w.token <> ''
