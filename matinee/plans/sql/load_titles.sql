-- One title per item, also without its year.
SELECT movie_id AS item_id, min(title) AS title,
       regexp_replace(min(title), ' *\([0-9]{4}\) *$', '') AS display_title
FROM movie_titles
WHERE movie_id <> '' AND title <> ''
GROUP BY movie_id
