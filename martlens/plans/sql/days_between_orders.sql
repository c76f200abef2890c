WITH d AS (SELECT DISTINCT customer_key, order_id, ts FROM (SELECT customer_key, order_id, order_purchase_timestamp AS ts FROM fact_orders WHERE customer_key IS NOT NULL)),
g AS (SELECT (ts::DATE - (lag(ts) OVER (PARTITION BY customer_key ORDER BY ts, order_id))::DATE) AS gap FROM d),
c AS (SELECT gap AS gap_days, count(*) AS gaps FROM g WHERE gap IS NOT NULL GROUP BY 1)
SELECT gap_days::INT AS gap_days, gaps, (sum(gaps) OVER (ORDER BY gap_days))::DOUBLE / sum(gaps) OVER () AS cumulative_share FROM c
