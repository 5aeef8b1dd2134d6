-- Each user's current rating of each item.
-- uses: valid_ratings
SELECT * FROM valid_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
