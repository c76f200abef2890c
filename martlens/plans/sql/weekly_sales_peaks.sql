WITH x AS (SELECT (o.order_purchase_timestamp::DATE - (isodow(o.order_purchase_timestamp) - 1) * INTERVAL 1 DAY)::DATE AS ws,
             count(DISTINCT o.order_id) AS orders, sum(i.price) AS revenue
           FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
           WHERE o.order_status = 'delivered' GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(ws) FROM x), (SELECT max(ws) FROM x), INTERVAL 7 DAY))::DATE AS ws),
f AS (SELECT cal.ws, coalesce(x.orders, 0) AS orders, coalesce(x.revenue, 0) AS revenue FROM cal LEFT JOIN x ON cal.ws = x.ws),
r AS (SELECT *, orders::DOUBLE / NULLIF(avg(orders) OVER (PARTITION BY date_trunc('month', ws)), 0) AS ratio FROM f)
SELECT ws AS week_start, orders, revenue, ratio AS ratio_to_month_avg, coalesce(ratio >= 2, false) AS is_peak FROM r
