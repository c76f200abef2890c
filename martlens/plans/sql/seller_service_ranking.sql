WITH pairs AS (
    SELECT DISTINCT i.seller_key, o.order_id, (epoch_us(o.delivered_timestamp) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS days
    FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered' AND o.delivered_timestamp IS NOT NULL
), sellers AS (
    SELECT seller_key, count(*) AS n, avg(days) AS a, var_pop(days) * count(*) AS spread FROM pairs GROUP BY seller_key
), totals AS (
    SELECT sum(n) AS total, count(*) AS k, sum(n * a) / sum(n) AS m, sum(spread) / (sum(n) - count(*)) AS v, sum(n * n) AS squares FROM sellers
), spreads AS (
    SELECT any_value(m) AS m, any_value(v) AS v,
           greatest(0, (sum(n * (a - m) ** 2) - (any_value(k) - 1) * any_value(v)) / (any_value(total) - any_value(squares) / any_value(total))) AS b
    FROM sellers, totals
), fair AS (
    SELECT seller_key, n AS orders, a AS avg_delivery_days, CASE WHEN b = 0 THEN m ELSE (n * b * a + v * m) / (n * b + v) END AS fair_delivery_days
    FROM sellers, spreads
)
SELECT row_number() OVER (ORDER BY fair_delivery_days DESC, seller_key) AS service_rank, seller_key, orders, avg_delivery_days, fair_delivery_days
FROM fair
