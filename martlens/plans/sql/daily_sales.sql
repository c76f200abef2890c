WITH rev AS (SELECT order_id, sum(price) AS revenue FROM fact_order_items GROUP BY 1),
d AS (SELECT o.order_purchase_timestamp::DATE AS d, count(DISTINCT o.order_id) AS orders,
        count(DISTINCT CASE WHEN o.order_status = 'delivered' THEN o.order_id END) AS delivered_orders,
        sum(CASE WHEN o.order_status = 'delivered' THEN r.revenue END) AS revenue
      FROM fact_orders o LEFT JOIN rev r ON o.order_id = r.order_id GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(order_purchase_timestamp)::DATE FROM fact_orders),
                                      (SELECT max(order_purchase_timestamp)::DATE FROM fact_orders), INTERVAL 1 DAY))::DATE AS d)
SELECT cal.d AS order_date, coalesce(orders, 0) AS orders, coalesce(delivered_orders, 0) AS delivered_orders, coalesce(revenue, 0) AS revenue
FROM cal LEFT JOIN d ON cal.d = d.d
