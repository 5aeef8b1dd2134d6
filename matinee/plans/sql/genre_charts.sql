-- All well-voted films, ranked per genre.
-- uses: film_vote_scores, film_genres
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, catalog_id) AS rank,
       catalog_id, title, score
FROM film_vote_scores JOIN film_genres USING (catalog_id)
WHERE total_votes > 50
