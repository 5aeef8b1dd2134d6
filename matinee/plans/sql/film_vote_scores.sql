-- Each catalog film's mean vote.
-- uses: load_votes, load_catalog
SELECT catalog_id, title, total_votes, CAST(list_sum(votes) AS BIGINT) AS bucket_votes,
       list_sum([stars * votes[stars] FOR stars IN range(1, 11)]) / nullif(total_votes, 0) AS score
FROM load_votes JOIN load_catalog USING (catalog_id)
