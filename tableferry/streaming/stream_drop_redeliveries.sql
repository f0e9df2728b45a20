SELECT DISTINCT * EXCLUDE (refresh_date) FROM order_refresh
