WITH p AS (SELECT -o.diff_hours_delivered_to_estimated / 24.0 AS x, r.s AS y FROM fact_orders o
       JOIN (SELECT order_id, avg(score) AS s FROM fact_reviews GROUP BY 1) r ON o.order_id = r.order_id
       WHERE o.order_status = 'delivered' AND o.diff_hours_delivered_to_estimated IS NOT NULL)
SELECT count(*) AS orders,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson_r,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS points_per_day
FROM p
