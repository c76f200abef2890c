WITH days AS (
    SELECT DISTINCT customer_key, CAST(order_purchase_timestamp AS DATE) AS d FROM fact_orders WHERE customer_key IS NOT NULL
), bounds AS (
    SELECT max(CAST(order_purchase_timestamp AS DATE)) AS last_day FROM fact_orders
), lapses AS (
    SELECT a.customer_key, min(a.d) + 181 AS gone
    FROM days a, bounds
    WHERE a.d + 181 <= last_day
      AND NOT EXISTS (SELECT 1 FROM days b WHERE b.customer_key = a.customer_key AND b.d > a.d AND b.d <= a.d + 180)
    GROUP BY a.customer_key
), times AS (
    SELECT coalesce(gone, last_day) - first_day AS t, gone IS NOT NULL AS lapsed
    FROM (SELECT customer_key, min(d) AS first_day FROM days GROUP BY customer_key) LEFT JOIN lapses USING (customer_key), bounds
), steps AS (
    SELECT t, (SELECT count(*) FROM times o WHERE o.t >= s.t) AS at_risk, count(*) AS lapsed
    FROM times s WHERE lapsed GROUP BY t
)
SELECT CAST(t AS INTEGER) AS days_since_first, at_risk, lapsed,
       product(1 - lapsed / at_risk) OVER (ORDER BY t) AS active_share
FROM steps
