-- What each target has rated and seen.
-- uses: targets, load_ratings, user_profiles, load_catalog
SELECT *, (SELECT count(*) FROM load_catalog) - n_seen AS n_unseen,
       CASE WHEN n_rated = 0 THEN 'no_ratings' WHEN n_seen = 0 THEN 'no_seeds' ELSE 'ready' END AS status
FROM (
    SELECT target_id,
           (SELECT count(*) FROM load_ratings WHERE user_id = target_id) AS n_rated,
           (SELECT count(*) FROM user_profiles WHERE user_id = target_id) AS n_seen
    FROM targets
)
