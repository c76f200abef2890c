WITH m AS (SELECT p.product_category AS g, date_trunc('month', o.order_purchase_timestamp)::DATE AS ms,
              count(DISTINCT o.order_id) AS orders, sum(i.price) AS revenue
       FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id JOIN dim_products p ON i.product_key = p.product_key WHERE o.order_status = 'delivered' GROUP BY 1, 2),
b AS (SELECT min(date_trunc('month', order_purchase_timestamp))::DATE AS lo, max(date_trunc('month', order_purchase_timestamp))::DATE AS hi FROM fact_orders),
grid AS (SELECT g, unnest(generate_series(((SELECT lo FROM b) + INTERVAL 12 MONTH)::DATE, (SELECT hi FROM b), INTERVAL 1 MONTH))::DATE AS ms FROM (SELECT DISTINCT g FROM m)),
j AS (SELECT grid.g, grid.ms, coalesce(c.revenue, 0) AS revenue, coalesce(p.revenue, 0) AS prior
      FROM grid LEFT JOIN m c ON grid.g IS NOT DISTINCT FROM c.g AND grid.ms = c.ms
      LEFT JOIN m p ON grid.g IS NOT DISTINCT FROM p.g AND grid.ms = (p.ms + INTERVAL 12 MONTH)::DATE)
SELECT g AS product_category, ms AS month_start, revenue, prior AS revenue_prior_year, (revenue - prior)::DOUBLE / NULLIF(prior, 0)::DOUBLE AS yoy_growth FROM j
