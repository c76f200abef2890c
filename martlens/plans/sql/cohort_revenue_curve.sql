WITH f AS (SELECT customer_key, date_trunc('month', min(ts))::DATE AS cohort_start FROM (SELECT customer_key, order_id, order_purchase_timestamp AS ts FROM fact_orders WHERE customer_key IS NOT NULL) GROUP BY 1),
sz AS (SELECT cohort_start, count(*) AS cohort_size FROM f GROUP BY 1),
lastm AS (SELECT max(date_trunc('month', order_purchase_timestamp))::DATE AS lm FROM fact_orders),
grid AS (SELECT cohort_start, cohort_size, unnest(range(0, (12 * (year((SELECT lm FROM lastm)) - year(cohort_start)) + month((SELECT lm FROM lastm)) - month(cohort_start)) + 1)) AS months_since FROM sz),
rev AS (SELECT f.cohort_start, (12 * (year(o.order_purchase_timestamp) - year(f.cohort_start)) + month(o.order_purchase_timestamp) - month(f.cohort_start)) AS months_since, sum(i.price) AS revenue
        FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id JOIN f ON o.customer_key = f.customer_key
        WHERE o.order_status = 'delivered' GROUP BY 1, 2),
g AS (SELECT grid.cohort_start, grid.months_since, grid.cohort_size, coalesce(rev.revenue, 0) AS revenue
      FROM grid LEFT JOIN rev ON grid.cohort_start = rev.cohort_start AND grid.months_since = rev.months_since)
SELECT cohort_start, months_since::INT AS months_since, revenue,
  (sum(revenue) OVER (PARTITION BY cohort_start ORDER BY months_since ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / cohort_size
    AS cumulative_revenue_per_customer
FROM g
