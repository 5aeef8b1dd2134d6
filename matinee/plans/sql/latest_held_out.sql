-- The latest rating of each user who has at least five.
-- uses: load_ratings
SELECT * FROM load_ratings
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, item_id) = 1
    AND count(*) OVER (PARTITION BY user_id) >= 5
