-- The content score of every film against every film as a seed.
-- uses: load_catalog, shared_entries
WITH counted AS (
    SELECT seed_id, catalog_id,
           sum(shared) FILTER (kind = 'genre') AS genres, sum(shared) FILTER (kind = 'actor') AS actors
    FROM shared_entries
    GROUP BY ALL
)
SELECT s.catalog_id AS seed_id, c.catalog_id,
       1 / (2 + abs(s.release_year - c.release_year)) AS year_score,
       CAST(coalesce(o.genres, 0) AS BIGINT) AS genre_overlap,
       CAST(coalesce(o.actors, 0) AS BIGINT) AS cast_overlap,
       s.director = c.director AS same_director,
       genre_overlap = len(s.genres) AS all_genres,
       cast_overlap = len(s.actors) AS all_cast,
       CAST(CASE WHEN all_genres AND all_cast THEN 1
                 WHEN all_genres OR all_cast OR same_director THEN 0.5 ELSE 0 END AS DOUBLE) AS bonus,
       year_score + genre_overlap + CAST(same_director AS INTEGER) + cast_overlap + bonus AS score
FROM load_catalog s CROSS JOIN load_catalog c
LEFT JOIN counted o ON o.seed_id = s.catalog_id AND o.catalog_id = c.catalog_id
