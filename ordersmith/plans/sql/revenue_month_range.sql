-- Monthly revenue between 2023-01 and 2024-12 inclusive.
SELECT order_year_month, total_revenue FROM monthly_revenue_r
WHERE order_year_month >= '2023-01' AND order_year_month <= '2024-12'
ORDER BY order_year_month
