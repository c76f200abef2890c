WITH i AS (SELECT order_id, sum(price + freight_value) AS t FROM fact_order_items GROUP BY 1),
p AS (SELECT order_id, sum(value) AS t FROM fact_payments GROUP BY 1),
b AS (SELECT coalesce(i.order_id, p.order_id) AS order_id, coalesce(i.t, 0) AS items_total, coalesce(p.t, 0) AS paid_total
      FROM i FULL OUTER JOIN p ON i.order_id = p.order_id)
SELECT order_id, items_total, paid_total, paid_total - items_total AS difference FROM b WHERE items_total <> paid_total
