-- One lemma per form; the last line wins.
-- uses: valid_lemmas
SELECT form, arg_max(lemma, line_no) AS lemma FROM valid_lemmas GROUP BY form
