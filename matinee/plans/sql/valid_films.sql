-- The raw films with all seven fields and a plot of more than 30 characters.
SELECT * FROM film_catalog
WHERE imdb_title_id <> '' AND title <> '' AND release_year <> '' AND genre <> ''
  AND director <> '' AND actors <> '' AND length(description) > 30
