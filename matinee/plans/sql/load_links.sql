-- The distinct pairs of item and film.
SELECT DISTINCT movie_id AS item_id, 'tt' || imdb_id AS catalog_id
FROM movie_links
WHERE movie_id <> '' AND imdb_id <> ''
