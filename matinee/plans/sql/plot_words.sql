-- The distinct words of each plot, as written and normalized.
-- uses: load_catalog
SELECT catalog_id, word, lower(regexp_replace(word, '[[:punct:]]', '', 'g')) AS token,
       lower(word) IN (SELECT word FROM stop_words) AS is_stop_word
FROM (SELECT DISTINCT catalog_id, unnest(string_split(description, ' ')) AS word FROM load_catalog)
