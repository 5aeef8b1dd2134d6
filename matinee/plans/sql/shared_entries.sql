-- The genres and actors that two films share, each with the smaller of its two frequencies.
-- uses: load_catalog
WITH entries AS (
    SELECT catalog_id, kind, entry, count(*) AS frequency
    FROM (
        SELECT catalog_id, 'genre' AS kind, unnest(genres) AS entry FROM load_catalog
        UNION ALL
        SELECT catalog_id, 'actor', unnest(actors) FROM load_catalog
    )
    GROUP BY ALL
)
SELECT s.catalog_id AS seed_id, c.catalog_id, kind, entry, least(s.frequency, c.frequency) AS shared
FROM entries s JOIN entries c USING (kind, entry)
