-- Clean order rows.
SELECT order_id, customer_id, product, amount, order_date, status, order_year_month FROM clean_orders
