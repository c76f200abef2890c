WITH rpo AS (SELECT order_id, avg(score) AS s FROM fact_reviews GROUP BY 1),
t AS (SELECT CASE WHEN o.diff_hours_delivered_to_estimated IS NULL THEN 'unknown' ELSE coalesce(CASE WHEN trunc((-o.diff_hours_delivered_to_estimated) / 24.0)::INT <= 0 THEN 'On time' WHEN trunc((-o.diff_hours_delivered_to_estimated) / 24.0)::INT <= 1 THEN 'minor delay' WHEN trunc((-o.diff_hours_delivered_to_estimated) / 24.0)::INT <= 3 THEN 'small'
  WHEN trunc((-o.diff_hours_delivered_to_estimated) / 24.0)::INT <= 7 THEN 'medium' WHEN trunc((-o.diff_hours_delivered_to_estimated) / 24.0)::INT <= 14 THEN 'high' END, 'severe') END AS b, rpo.s
      FROM fact_orders o JOIN rpo ON o.order_id = rpo.order_id WHERE o.order_status = 'delivered')
SELECT b AS category_days_late, count(*) AS orders, avg(s) AS review_score FROM t GROUP BY 1
