-- The cosine of each target with every user who shares an item.
-- uses: targets, load_ratings, user_rating_stats
SELECT p.*, dot / nullif(t.norm * o.norm, 0) AS sim
FROM (
    SELECT a.user_id AS target_id, b.user_id AS peer_id, count(*) AS overlap, sum(a.rating * b.rating) AS dot
    FROM load_ratings a JOIN load_ratings b USING (item_id)
    WHERE a.user_id IN (FROM targets) AND a.user_id <> b.user_id
    GROUP BY ALL
) p
JOIN user_rating_stats t ON t.user_id = target_id
JOIN user_rating_stats o ON o.user_id = peer_id
