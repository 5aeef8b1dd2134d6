-- One typed row per usable film.
-- uses: valid_films
SELECT imdb_title_id AS catalog_id, title,
       CASE WHEN regexp_full_match(release_year, '[0-9]{1,9}')
            THEN CAST(release_year AS INTEGER) ELSE 0 END AS release_year,
       [trim(x, ' ') FOR x IN string_split(rtrim(genre, ','), ',') IF rtrim(genre, ',') <> ''] AS genres,
       director,
       [trim(x, ' ') FOR x IN string_split(rtrim(actors, ','), ',') IF rtrim(actors, ',') <> ''] AS actors,
       description
FROM (
    SELECT * FROM valid_films
    QUALIFY row_number() OVER (
        PARTITION BY imdb_title_id ORDER BY title, release_year, genre, director, actors, description) = 1
)
