WITH c AS (SELECT customer_key, date_trunc('month', min(ts))::DATE AS cohort_start, count(DISTINCT order_id) AS n FROM (SELECT customer_key, order_id, order_purchase_timestamp AS ts FROM fact_orders WHERE customer_key IS NOT NULL) GROUP BY 1)
SELECT cohort_start, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
  (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_rate, sum(n)::DOUBLE / count(*) AS orders_per_customer
FROM c GROUP BY 1
