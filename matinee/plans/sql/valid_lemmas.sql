-- The dictionary lines that have a lemma and a form.
SELECT line_no, split_part(line_text, chr(9), 1) AS lemma, split_part(line_text, chr(9), 2) AS form
FROM lemma_lines
WHERE lemma <> '' AND form <> ''
