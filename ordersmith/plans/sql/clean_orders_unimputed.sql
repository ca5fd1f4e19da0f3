-- Clean order rows with the parsed amount, before median imputation.
SELECT order_id, customer_id, product, amount, order_date, status,
       strftime(order_date, '%Y-%m') AS order_year_month
FROM kept_orders
