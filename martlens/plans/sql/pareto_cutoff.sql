WITH a AS (SELECT p.product_category, sum(i.price) AS rev
           FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id JOIN dim_products p ON i.product_key = p.product_key JOIN fact_reviews rv ON o.order_id = rv.order_id
           WHERE o.order_status = 'delivered' AND o.customer_key IS NOT NULL GROUP BY 1),

r AS (SELECT *, sum(rev) OVER (ORDER BY rev DESC, product_category ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             sum(rev) OVER () AS tot FROM a)
,
n AS (SELECT *, (run - rev) * 100 < tot * 80 AS needed FROM r)
SELECT count(*) FILTER (WHERE needed) AS categories_needed, count(*) AS total_categories,
  100.0 * count(*) FILTER (WHERE needed) / count(*) AS category_pct,
  max(CASE WHEN needed THEN 100.0 * run::DOUBLE / tot::DOUBLE END) AS revenue_pct
FROM n
