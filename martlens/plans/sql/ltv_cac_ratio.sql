WITH sp AS (SELECT month_start, sum(spend) AS spend FROM marketing_spend GROUP BY 1),
f AS (SELECT customer_key, date_trunc('month', min(ts))::DATE AS month_start FROM (SELECT customer_key, order_id, order_purchase_timestamp AS ts FROM fact_orders WHERE customer_key IS NOT NULL) GROUP BY 1),
l AS (SELECT o.customer_key, sum(i.price) AS ltv, count(DISTINCT o.order_id) AS order_count,
          min(o.order_purchase_timestamp) AS first_ts, max(o.order_purchase_timestamp) AS last_ts
   FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
   WHERE o.order_status = 'delivered' AND o.customer_key IS NOT NULL GROUP BY 1),
c AS (SELECT f.month_start, count(*) AS n, sum(coalesce(l.ltv, 0)) AS s FROM f LEFT JOIN l USING (customer_key) GROUP BY 1),
j AS (SELECT sp.month_start, c.s::DOUBLE / c.n AS avg_ltv, sp.spend::DOUBLE / NULLIF(c.n, 0) AS cac FROM sp LEFT JOIN c USING (month_start))
SELECT month_start, avg_ltv, cac, avg_ltv / NULLIF(cac, 0) AS ltv_cac_ratio FROM j
