-- Each film's own dictionary.
-- uses: plot_words, load_lemmas
SELECT catalog_id AS seed_id, form AS token, lemma FROM plot_words JOIN load_lemmas ON form = word
