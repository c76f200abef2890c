WITH m AS (SELECT p.product_category AS g, date_trunc('month', o.order_purchase_timestamp)::DATE AS ms,
              count(DISTINCT o.order_id) AS orders, sum(i.price) AS revenue
       FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id JOIN dim_products p ON i.product_key = p.product_key
       WHERE o.order_status = 'delivered' GROUP BY 1, 2),
b AS (SELECT min(date_trunc('month', order_purchase_timestamp))::DATE AS lo, max(date_trunc('month', order_purchase_timestamp))::DATE AS hi FROM fact_orders),
s AS (SELECT grid.g, grid.ms, (12 * (year(grid.ms) - year((SELECT lo FROM b))) + month(grid.ms) - month((SELECT lo FROM b))) AS t,
             coalesce(m.orders, 0)::DOUBLE AS orders, coalesce(m.revenue, 0)::DOUBLE AS revenue
      FROM (SELECT g, unnest(generate_series((SELECT lo FROM b), (SELECT hi FROM b), INTERVAL 1 MONTH))::DATE AS ms FROM (SELECT DISTINCT g FROM m)) grid
      LEFT JOIN m ON grid.g IS NOT DISTINCT FROM m.g AND grid.ms = m.ms),
h AS (SELECT unnest(range(1, 4)) AS step),
r AS (SELECT *, row_number() OVER (PARTITION BY g ORDER BY ms DESC) AS back FROM s),
f AS (SELECT g, max(ms) AS last, avg(orders) FILTER (WHERE back <= 3) AS o, avg(revenue) FILTER (WHERE back <= 3) AS r FROM r GROUP BY 1)
SELECT g AS product_category, (last + step * INTERVAL 1 MONTH)::DATE AS month_start, o AS orders_forecast, r AS revenue_forecast FROM f, h
