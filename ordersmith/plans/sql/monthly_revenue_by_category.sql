-- Completed revenue per month and product category.
SELECT order_year_month, category, @MONEY_SUM(amount)@ AS total_revenue, count(order_id) AS num_orders
FROM completed_enriched WHERE order_year_month IS NOT NULL AND category IS NOT NULL
GROUP BY order_year_month, category
