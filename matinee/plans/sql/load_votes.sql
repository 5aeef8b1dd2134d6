-- One histogram per film.
-- uses: valid_votes
SELECT * FROM valid_votes
QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY total_votes DESC, list_reverse(votes) DESC) = 1
