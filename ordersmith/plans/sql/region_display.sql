-- Regional results as displayed.
SELECT coalesce(region, 'Unknown') AS region_label, @COUNT_TEXT(num_customers)@ AS customers_text,
       @COUNT_TEXT(num_orders)@ AS orders_text, @MONEY_TEXT(total_revenue)@ AS revenue_text,
       @MONEY_TEXT(avg_revenue_per_customer)@ AS per_customer_text
FROM regional_analysis_r
