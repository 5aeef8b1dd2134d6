-- Where each rated item's way to the catalog ends.
-- uses: load_ratings, load_links, load_catalog, load_titles
SELECT item_id, n_ratings, count(l.catalog_id) AS n_links, count(c.catalog_id) AS n_films,
       CASE WHEN n_films > 0 THEN 'matched'
            WHEN n_links = 0 THEN 'no_link'
            WHEN count(raw.imdb_title_id) > 0 THEN 'film_rejected'
            ELSE 'film_unknown' END AS status,
       item_id IN (SELECT item_id FROM load_titles) AS has_title
FROM (SELECT item_id, count(*) AS n_ratings FROM load_ratings GROUP BY item_id)
LEFT JOIN load_links l USING (item_id)
LEFT JOIN load_catalog c ON c.catalog_id = l.catalog_id
LEFT JOIN (SELECT DISTINCT imdb_title_id FROM film_catalog) raw ON raw.imdb_title_id = l.catalog_id
GROUP BY item_id, n_ratings
