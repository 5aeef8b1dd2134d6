-- For each film that the feed adds, the ten users whose seeds it resembles most.
-- uses: merge_catalog_feed, load_catalog, user_seeds, load_ratings, load_links
WITH compared AS (
    SELECT s.catalog_id AS seed_id, f.catalog_id, abs(s.release_year - f.release_year) AS gap,
           CAST(s.director = f.director AS INTEGER) AS d, len(s.genres) AS n_g, len(s.actors) AS n_c,
           coalesce(list_sum([least(len([x FOR x IN s.genres IF x = e]), len([x FOR x IN f.genres IF x = e]))
                              FOR e IN list_intersect(s.genres, f.genres)]), 0) AS g,
           coalesce(list_sum([least(len([x FOR x IN s.actors IF x = e]), len([x FOR x IN f.actors IF x = e]))
                              FOR e IN list_intersect(s.actors, f.actors)]), 0) AS c
    FROM load_catalog s, merge_catalog_feed f
    WHERE f.origin = 'inserted'
), scored AS (
    SELECT catalog_id, user_id,
           max(1 / (2 + gap) + g + d + c + CASE WHEN g = n_g AND c = n_c THEN 1
                                                WHEN g = n_g OR c = n_c OR d = 1 THEN 0.5 ELSE 0 END) AS score
    FROM compared JOIN user_seeds USING (seed_id)
    GROUP BY ALL
)
SELECT catalog_id, row_number() OVER (PARTITION BY catalog_id ORDER BY round(score, 9) DESC, user_id) AS rank,
       user_id, score
FROM scored ANTI JOIN (FROM load_ratings JOIN load_links USING (item_id)) USING (user_id, catalog_id)
QUALIFY rank <= 10
