WITH centroids AS (
  SELECT zip_prefix, AVG(lat) AS lat, AVG(lng) AS lng FROM (SELECT DISTINCT zip_prefix, lat, lng FROM geolocation)
  WHERE lat BETWEEN -40 AND 8 AND lng BETWEEN -80 AND -30 GROUP BY zip_prefix
),
areas AS (
  SELECT g.zip_prefix, g.lat, g.lng, COUNT(*) AS orders, COUNT(*) FILTER (flag_delivered_after_estimated = 1) AS late
  FROM fact_orders JOIN dim_customers c USING (customer_key) JOIN centroids g ON g.zip_prefix = c.customer_zip_prefix
  WHERE order_status = 'delivered' AND flag_delivered_after_estimated IS NOT NULL GROUP BY ALL
),
nearby AS (
  SELECT a.zip_prefix, a.lat, a.lng, SUM(b.orders)::BIGINT AS nearby_orders, SUM(b.late)::BIGINT AS nearby_late
  FROM areas a JOIN areas b ON 2 * 6371 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2))) <= 100
  GROUP BY ALL
),
shares AS (SELECT SUM(late) / SUM(orders) AS p FROM areas)
SELECT zip_prefix, lat, lng, nearby_orders, nearby_late, nearby_orders * p AS expected_late,
  nearby_late - nearby_orders * p > 0 AND nearby_late - nearby_orders * p >= 3 * sqrt(nearby_orders * p * (1 - p)) AS is_hot_spot
FROM nearby, shares
