-- Completed orders, revenue and median amount per catalog row.
SELECT p.product_id, p.product_name, p.category, coalesce(s.num_orders, 0) AS num_orders,
       coalesce(s.total_revenue, 0.0) AS total_revenue, s.median_amount
FROM pr p LEFT JOIN (
    SELECT product, count(*) AS num_orders, @MONEY_SUM(amount)@ AS total_revenue, median(amount) AS median_amount
    FROM clean_orders WHERE status = 'completed' AND order_id IS NOT NULL AND product IS NOT NULL
    GROUP BY product
) s ON p.product_name = s.product
