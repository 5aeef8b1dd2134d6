-- The raw vote rows whose eleven numbers are all readable.
SELECT imdb_title_id AS catalog_id, CAST(total_votes AS BIGINT) AS total_votes,
       CAST(counts AS BIGINT[]) AS votes
FROM (
    SELECT *, [votes_1, votes_2, votes_3, votes_4, votes_5,
               votes_6, votes_7, votes_8, votes_9, votes_10] AS counts
    FROM film_votes
)
WHERE imdb_title_id <> '' AND regexp_full_match(total_votes, '[0-9]{1,9}')
  AND len([x FOR x IN counts IF regexp_full_match(x, '[0-9]{1,9}')]) = 10
