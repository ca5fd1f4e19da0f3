-- Raw order rows with neither id.
SELECT order_id, customer_id, product, amount, order_date, status, received_at FROM ro
WHERE order_id IS NULL AND customer_id IS NULL
