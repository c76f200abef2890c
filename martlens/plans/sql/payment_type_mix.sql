SELECT type, count(*) AS payment_rows, count(DISTINCT order_id) AS orders, sum(value) AS total_value,
  100.0 * sum(value)::DOUBLE / sum(sum(value)) OVER ()::DOUBLE AS value_pct, avg(installments) AS avg_installments
FROM fact_payments GROUP BY type
