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
f AS (SELECT g, max(ms) AS last, count(*) AS n,
        coalesce(regr_slope(orders, t), 0) AS bo, coalesce(regr_slope(revenue, t), 0) AS br, avg(orders) AS mo, avg(revenue) AS mr, avg(t) AS mt FROM s GROUP BY 1),
fi AS (SELECT *, mo - bo * mt AS ao, mr - br * mt AS ar FROM f),
e AS (SELECT s.g, month(s.ms) AS moy, avg(s.orders - (fi.ao + fi.bo * s.t)) AS eo, avg(s.revenue - (fi.ar + fi.br * s.t)) AS er
      FROM s JOIN fi ON s.g IS NOT DISTINCT FROM fi.g GROUP BY 1, 2),
a AS (SELECT fi.*, step, (last + step * INTERVAL 1 MONTH)::DATE AS ms, n - 1 + step AS t FROM fi, h)
SELECT a.g AS product_category, a.ms AS month_start, ao + bo * t + coalesce(eo, 0) AS orders_forecast, ar + br * t + coalesce(er, 0) AS revenue_forecast
FROM a LEFT JOIN e ON a.g IS NOT DISTINCT FROM e.g AND month(a.ms) = e.moy
