SELECT count(DISTINCT product_category) AS n_distinct FROM dim_products
