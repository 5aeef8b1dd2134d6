-- The errors on each target's latest fifth of ratings, per similarity, method and k.
-- uses: targets, load_ratings
WITH held AS (
    SELECT user_id, item_id, rating AS actual FROM load_ratings
    WHERE user_id IN (FROM targets)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, item_id)
            <= count(*) OVER (PARTITION BY user_id) // 5
), training AS (
    SELECT *, avg(rating) OVER (PARTITION BY user_id) AS mean
    FROM load_ratings ANTI JOIN held USING (user_id, item_id)
), grid AS (
    FROM unnest(['cosine', 'pearson']) s(similarity),
         unnest(['mean_rating', 'weighted', 'centered']) m(method),
         unnest(CAST([1, 3, 5, 10, 20] AS BIGINT[])) n(k)
), vectors AS (
    SELECT *, sqrt(sum(x * x) OVER (PARTITION BY similarity, user_id)) AS norm
    FROM (
        SELECT *, CASE WHEN similarity = 'cosine' THEN rating
                       WHEN abs(rating - mean) < 1e-9 THEN 0 ELSE rating - mean END AS x
        FROM training, (SELECT DISTINCT similarity FROM grid)
    )
), own AS MATERIALIZED (
    FROM vectors WHERE user_id IN (FROM targets)
), sims AS (
    SELECT similarity, a.user_id AS target_id, b.user_id AS peer_id,
           sum(a.x * b.x) / nullif(max(a.norm * b.norm), 0) AS cosine
    FROM own a JOIN vectors b USING (similarity, item_id)
    GROUP BY ALL
), neighbors AS (
    SELECT *, row_number() OVER (
        PARTITION BY similarity, target_id, item_id ORDER BY round(sim, 9) DESC, peer_id) AS place
    FROM (
        SELECT v.similarity, h.user_id AS target_id, item_id, actual, v.user_id AS peer_id, rating, mean,
               IF(abs(cosine) >= 1e-9, cosine, 0) AS sim
        FROM held h JOIN vectors v USING (item_id)
        LEFT JOIN sims s ON s.similarity = v.similarity AND s.target_id = h.user_id AND s.peer_id = v.user_id
    )
), errors AS (
    SELECT similarity, method, k, CASE method
               WHEN 'mean_rating' THEN avg(rating)
               WHEN 'weighted' THEN sum(sim * rating) / nullif(sum(abs(sim)), 0)
               ELSE target_mean + sum(sim * (rating - mean)) / nullif(sum(abs(sim)), 0)
           END - actual AS miss
    FROM neighbors JOIN grid USING (similarity)
    JOIN (SELECT user_id AS target_id, avg(rating) AS target_mean FROM training GROUP BY ALL) USING (target_id)
    WHERE place <= k
    GROUP BY similarity, method, k, target_id, item_id, actual, target_mean
)
SELECT similarity, method, k, (SELECT count(*) FROM held) AS n_held, count(miss) AS n_predicted,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM grid LEFT JOIN errors USING (similarity, method, k)
GROUP BY similarity, method, k
