-- The dictionary entries whose form stands verbatim in a film's plot.
-- uses: own_lemmas
SELECT seed_id AS catalog_id, token AS form, lemma FROM own_lemmas
