-- Every valid raw rating, typed.
SELECT user_id, movie_id AS item_id, CAST(trim(rating, ' ') AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(rated_at, '[0-9]{1,10}') THEN CAST(rated_at AS BIGINT) END AS ts
FROM ratings
WHERE user_id <> '' AND movie_id <> '' AND regexp_full_match(rating, ' *[0-9]{1,9}(\.[0-9]+)? *')
