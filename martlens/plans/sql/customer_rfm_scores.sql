WITH t AS (SELECT o.customer_key, sum(i.price) AS ltv, count(DISTINCT o.order_id) AS order_count,
          min(o.order_purchase_timestamp) AS first_ts, max(o.order_purchase_timestamp) AS last_ts
   FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
   WHERE o.order_status = 'delivered' AND o.customer_key IS NOT NULL GROUP BY 1), ref AS (SELECT max(order_purchase_timestamp)::DATE AS r FROM fact_orders),
b AS (SELECT customer_key, ((SELECT r FROM ref) - last_ts::DATE)::INT AS recency_days, order_count AS frequency, ltv AS monetary FROM t)
SELECT customer_key, recency_days, frequency, monetary,
  ntile(5) OVER (ORDER BY recency_days DESC, customer_key)::INT AS r_score,
  ntile(5) OVER (ORDER BY frequency, customer_key)::INT AS f_score,
  ntile(5) OVER (ORDER BY monetary, customer_key)::INT AS m_score
FROM b
