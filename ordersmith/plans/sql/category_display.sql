-- Category performance as displayed.
SELECT coalesce(category, 'Unknown') AS category_label, @MONEY_TEXT(total_revenue)@ AS revenue_text,
       @MONEY_TEXT(avg_order_value)@ AS aov_text, @COUNT_TEXT(num_orders)@ AS orders_text
FROM category_performance_r
