-- Each user's island, found by passing the smallest user id along shared items until nothing changes.
-- uses: load_ratings
WITH RECURSIVE spread AS (
    SELECT DISTINCT user_id, user_id AS label FROM load_ratings
    UNION
    SELECT user_id, min(label)
    FROM (SELECT item_id, min(label) AS label FROM spread JOIN load_ratings USING (user_id) GROUP BY item_id)
    JOIN load_ratings USING (item_id)
    GROUP BY user_id
), users AS (
    SELECT user_id, min(label) AS component_id FROM spread GROUP BY user_id
)
SELECT *
FROM users
JOIN (
    SELECT component_id, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
    FROM users JOIN load_ratings USING (user_id)
    GROUP BY component_id
) USING (component_id)
