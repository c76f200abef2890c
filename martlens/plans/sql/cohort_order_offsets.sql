WITH o AS (SELECT customer_key, order_id, order_purchase_timestamp AS ts FROM fact_orders WHERE customer_key IS NOT NULL), f AS (SELECT customer_key, min(ts) AS first_order FROM o GROUP BY 1)
SELECT o.customer_key, o.order_id, o.ts AS order_purchase_timestamp, f.first_order, (12 * (year(o.ts) - year(f.first_order)) + month(o.ts) - month(f.first_order))::INT AS rp
FROM o JOIN f USING (customer_key)
