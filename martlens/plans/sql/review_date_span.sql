SELECT min(creation_date) AS min_date, max(creation_date) AS max_date, year(max(creation_date)) - year(min(creation_date)) AS diff_between_oldest_newest_review FROM fact_reviews
