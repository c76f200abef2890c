SELECT DISTINCT seller_state FROM dim_sellers
