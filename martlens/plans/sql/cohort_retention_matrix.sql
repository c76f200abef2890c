WITH o AS (SELECT customer_key, order_id, order_purchase_timestamp AS ts FROM fact_orders WHERE customer_key IS NOT NULL), f AS (SELECT customer_key, min(ts) AS first_order FROM o GROUP BY 1),
a AS (SELECT date_trunc('month', f.first_order)::DATE AS cohort_start, (12 * (year(o.ts) - year(f.first_order)) + month(o.ts) - month(f.first_order))::INT AS months_since,
        count(DISTINCT o.customer_key) AS active_customers FROM o JOIN f USING (customer_key) GROUP BY 1, 2),
s AS (SELECT date_trunc('month', first_order)::DATE AS cohort_start, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT a.cohort_start, months_since, active_customers, cohort_size, 100.0 * active_customers / cohort_size AS retention_pct
FROM a JOIN s USING (cohort_start)
