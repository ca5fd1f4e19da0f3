-- The raw order feed with null tokens as null.
SELECT order_id, customer_id, product, amount, order_date, status, received_at FROM ro
