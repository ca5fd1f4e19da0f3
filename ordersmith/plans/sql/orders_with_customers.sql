-- Every clean order with its clean customer.
SELECT order_id, customer_id, product, amount, order_date, status, order_year_month,
       name, email, region, signup_date, is_valid_email
FROM orders_customers
