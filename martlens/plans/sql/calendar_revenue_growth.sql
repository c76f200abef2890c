WITH m AS (
  SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS ms, sum(i.price) AS revenue
  FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(ms) FROM m), (SELECT max(ms) FROM m), INTERVAL 1 MONTH))::DATE AS ms),
f AS (SELECT cal.ms, coalesce(m.revenue, 0) AS revenue FROM cal LEFT JOIN m ON cal.ms = m.ms)
SELECT year(ms) AS year, month(ms) AS month, revenue, lag(revenue) OVER (ORDER BY ms) AS previous_month_revenue,
  (revenue - lag(revenue) OVER (ORDER BY ms))::DOUBLE / NULLIF(lag(revenue) OVER (ORDER BY ms), 0)::DOUBLE AS pct_growth_from_previous_month
FROM f
