WITH m AS (SELECT DISTINCT customer_key, date_trunc('month', ts)::DATE AS ms FROM (SELECT customer_key, order_id, order_purchase_timestamp AS ts FROM fact_orders WHERE customer_key IS NOT NULL)),
last AS (SELECT max(ms) AS lm FROM m),
r AS (SELECT a.ms, count(*) AS active_customers, count(b.customer_key) AS retained
      FROM m a LEFT JOIN m b ON a.customer_key = b.customer_key AND b.ms = (a.ms + INTERVAL 1 MONTH)::DATE GROUP BY 1)
SELECT ms AS month_start, active_customers,
  CASE WHEN ms < (SELECT lm FROM last) THEN retained END AS retained_customers,
  CASE WHEN ms < (SELECT lm FROM last) THEN 100.0 * retained / active_customers END AS retention_pct
FROM r
