WITH reviews AS (SELECT DISTINCT * FROM fact_reviews WHERE comment_message IS NOT NULL),
categories AS (SELECT DISTINCT i.order_id, p.product_category FROM fact_order_items i JOIN dim_products p ON i.product_key = p.product_key),
placed AS (
  SELECT c.product_category, coalesce(r.score <= 2, false) AS low,
         list_distinct(regexp_extract_all(lower(r.comment_message), '\p{L}[\p{L}\p{M}]*')) AS words
  FROM reviews r JOIN categories c ON r.order_id = c.order_id),
sizes AS (SELECT product_category, count_if(low) AS lows, greatest(count_if(NOT low), 1) AS others FROM placed GROUP BY 1),
counts AS (
  SELECT product_category, word, count_if(low) AS low_reviews, count_if(NOT low) AS other_reviews
  FROM (SELECT product_category, low, unnest(words) AS word FROM placed) GROUP BY 1, 2),
ranked AS (
  SELECT c.*, s.lows, s.others, row_number() OVER (
    PARTITION BY c.product_category ORDER BY low_reviews * others - other_reviews * lows DESC, word) AS rank
  FROM counts c JOIN sizes s ON c.product_category IS NOT DISTINCT FROM s.product_category
  WHERE low_reviews * others > other_reviews * lows)
SELECT product_category, rank, word, low_reviews, low_reviews / lows AS low_share, other_reviews / others AS other_share
FROM ranked WHERE rank <= 20
