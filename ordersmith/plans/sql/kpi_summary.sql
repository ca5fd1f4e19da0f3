-- Headline totals.
SELECT (SELECT count(*) FROM clean_orders) AS total_orders,
       (SELECT count(*) FROM clean_customers) AS total_customers,
       (SELECT @MONEY_SUM(total_revenue)@ FROM monthly_revenue_r) AS total_revenue,
       (SELECT count(*) FROM monthly_revenue_r) AS active_months
