SELECT DISTINCT seller_city FROM dim_sellers
