-- The status and fields of each feed message.
WITH records AS (
    SELECT DISTINCT update_id,
           CASE WHEN regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){7}') THEN [
               nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-3], '""', '"') ELSE x[:-2] END, '')
               FOR x IN regexp_extract_all(csv_line || ',', '("([^"]|"")*"|[^",]*),')
           ] END AS f
    FROM catalog_feed
)
SELECT update_id,
       CASE WHEN f IS NULL THEN 'malformed'
            WHEN f[1] = 'imdb_title_id' THEN 'header'
            WHEN list_count(f) < 7 THEN 'incomplete'
            WHEN length(f[7]) <= 30 THEN 'short_plot'
            ELSE 'ok' END AS status,
       f[1] AS imdb_title_id, f[2] AS title, f[3] AS release_year, f[4] AS genre,
       f[5] AS director, f[6] AS actors, f[7] AS description
FROM records
