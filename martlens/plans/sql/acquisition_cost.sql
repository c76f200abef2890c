WITH sp AS (SELECT month_start, sum(spend) AS spend FROM marketing_spend GROUP BY 1),
nc AS (SELECT date_trunc('month', min(ts))::DATE AS month_start, customer_key FROM (SELECT customer_key, order_id, order_purchase_timestamp AS ts FROM fact_orders WHERE customer_key IS NOT NULL) GROUP BY customer_key),
n AS (SELECT month_start, count(*) AS new_customers FROM nc GROUP BY 1)
SELECT sp.month_start, sp.spend, coalesce(n.new_customers, 0) AS new_customers, sp.spend::DOUBLE / NULLIF(n.new_customers, 0) AS cac
FROM sp LEFT JOIN n USING (month_start)
