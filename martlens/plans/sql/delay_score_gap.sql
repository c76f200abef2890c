WITH p AS (SELECT -o.diff_hours_delivered_to_estimated / 24.0 AS x, r.s AS y FROM fact_orders o
       JOIN (SELECT order_id, avg(score) AS s FROM fact_reviews GROUP BY 1) r ON o.order_id = r.order_id
       WHERE o.order_status = 'delivered' AND o.diff_hours_delivered_to_estimated IS NOT NULL)
SELECT count(*) FILTER (WHERE x > 7) AS delayed_orders, avg(y) FILTER (WHERE x > 7) AS delayed_score,
  count(*) FILTER (WHERE NOT x > 7) AS other_orders, avg(y) FILTER (WHERE NOT x > 7) AS other_score,
  avg(y) FILTER (WHERE x > 7) - avg(y) FILTER (WHERE NOT x > 7) AS score_gap
FROM p
