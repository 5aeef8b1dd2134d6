-- Each film's latest usable feed message, typed.
-- uses: parse_catalog_feed
SELECT imdb_title_id AS catalog_id, title,
       CASE WHEN regexp_full_match(release_year, '[0-9]{1,9}')
            THEN CAST(release_year AS INTEGER) ELSE 0 END AS release_year,
       [trim(x, ' ') FOR x IN string_split(rtrim(genre, ','), ',') IF rtrim(genre, ',') <> ''] AS genres,
       director,
       [trim(x, ' ') FOR x IN string_split(rtrim(actors, ','), ',') IF rtrim(actors, ',') <> ''] AS actors,
       description, update_id
FROM (
    SELECT * FROM parse_catalog_feed JOIN catalog_feed USING (update_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY imdb_title_id ORDER BY changed_at DESC, update_id DESC) = 1
)
