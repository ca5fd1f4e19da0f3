-- Outputs of the whole batch and their row counts.
SELECT 'customers_clean' AS output, (SELECT count(*) FROM clean_customers) AS rows
UNION ALL SELECT 'orders_clean', (SELECT count(*) FROM clean_orders)
UNION ALL SELECT 'monthly_revenue', (SELECT count(*) FROM monthly_revenue_r)
UNION ALL SELECT 'top_customers', (SELECT count(*) FROM top_customers_r)
UNION ALL SELECT 'category_performance', (SELECT count(*) FROM category_performance_r)
UNION ALL SELECT 'regional_analysis', (SELECT count(*) FROM regional_analysis_r)
