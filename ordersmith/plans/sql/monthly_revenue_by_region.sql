-- Completed revenue per month and customer region.
SELECT order_year_month, region, @MONEY_SUM(amount)@ AS total_revenue, count(order_id) AS num_orders
FROM completed_enriched WHERE order_year_month IS NOT NULL AND region IS NOT NULL
GROUP BY order_year_month, region
