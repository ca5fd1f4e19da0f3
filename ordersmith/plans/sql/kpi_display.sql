-- Headline figures as displayed.
SELECT @COUNT_TEXT(total_orders)@ AS orders_text, @COUNT_TEXT(total_customers)@ AS customers_text,
       @WHOLE_MONEY_TEXT(total_revenue)@ AS revenue_text, @COUNT_TEXT(active_months)@ AS months_text
FROM (SELECT (SELECT count(*) FROM clean_orders) AS total_orders,
             (SELECT count(*) FROM clean_customers) AS total_customers,
             (SELECT @MONEY_SUM(total_revenue)@ FROM monthly_revenue_r) AS total_revenue,
             (SELECT count(*) FROM monthly_revenue_r) AS active_months)
