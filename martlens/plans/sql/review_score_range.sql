SELECT min(score) AS min_score, max(score) AS max_score FROM fact_reviews
