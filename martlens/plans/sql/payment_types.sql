SELECT DISTINCT type FROM fact_payments
