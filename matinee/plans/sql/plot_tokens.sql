-- Every plot's tokens and their lemmas.
-- uses: load_catalog, load_lemmas
SELECT catalog_id, pos, token, coalesce(lemma, token) AS term
FROM (
    SELECT catalog_id, unnest(range(len(tokens))) AS pos, unnest(tokens) AS token
    FROM (
        SELECT catalog_id, rtrim(lower(regexp_replace(description, '[[:punct:]]', '', 'g')), ' ') AS text,
               string_split(text, ' ') AS tokens
        FROM load_catalog
    )
    WHERE text <> ''
)
LEFT JOIN load_lemmas ON form = token
