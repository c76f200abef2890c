WITH m AS (SELECT DISTINCT order_id, product_key FROM fact_order_items),
n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM fact_order_items),
c AS (SELECT product_key, count(*) AS k FROM m GROUP BY 1),
p AS (SELECT a.product_key AS antecedent, b.product_key AS consequent, count(*) AS pair_orders
      FROM m a JOIN m b ON a.order_id = b.order_id AND a.product_key <> b.product_key GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT antecedent, consequent, pair_orders, pair_orders / (SELECT n FROM n) AS support,
  pair_orders::DOUBLE / ca.k AS confidence, (pair_orders::DOUBLE / ca.k) / (cc.k / (SELECT n FROM n)) AS lift
FROM p JOIN c ca ON p.antecedent = ca.product_key JOIN c cc ON p.consequent = cc.product_key
