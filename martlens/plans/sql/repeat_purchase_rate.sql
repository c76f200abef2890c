WITH c AS (SELECT customer_key, count(DISTINCT order_id) AS n FROM (SELECT customer_key, order_id, order_purchase_timestamp AS ts FROM fact_orders WHERE customer_key IS NOT NULL) GROUP BY 1)
SELECT (count(*) FILTER (WHERE n >= 2))::DOUBLE / NULLIF(count(*), 0) AS repeat_purchase_rate FROM c
