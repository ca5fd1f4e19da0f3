-- Each category's share of completed orders.
SELECT category, num_orders, num_orders / nullif(sum(num_orders) OVER (), 0) AS order_share
FROM category_performance_r
