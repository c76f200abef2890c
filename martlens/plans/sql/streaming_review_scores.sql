WITH d AS (SELECT DISTINCT * FROM fact_reviews)
SELECT creation_date, count(*) AS reviews, avg(score) AS mean_score, count(*) FILTER (WHERE score <= 2)::DOUBLE / count(*) AS low_share
FROM d GROUP BY 1
