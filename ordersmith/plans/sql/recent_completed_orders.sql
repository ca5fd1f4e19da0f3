-- Completed clean orders on or after the churn cutoff.
SELECT order_id, customer_id, product, amount, order_date, status, order_year_month
FROM clean_orders, latest WHERE status = 'completed' AND order_date >= CAST(churn_cutoff AS DATE)
