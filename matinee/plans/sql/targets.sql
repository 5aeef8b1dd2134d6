-- The distinct users to recommend for.
SELECT DISTINCT target_id FROM target_users WHERE target_id IS NOT NULL
