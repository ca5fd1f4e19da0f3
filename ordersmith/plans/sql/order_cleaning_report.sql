-- Order cleaning metrics.
SELECT 'rows_before' AS metric, (SELECT count(*) FROM ro) AS value
UNION ALL SELECT 'keyless_dropped', (SELECT count(*) FROM ro WHERE order_id IS NULL AND customer_id IS NULL)
UNION ALL SELECT 'rows_after', (SELECT count(*) FROM clean_orders)
UNION ALL SELECT 'amounts_null_before_fill', (SELECT count(*) FROM kept_orders WHERE amount IS NULL)
UNION ALL SELECT 'amounts_null_after_fill', (SELECT count(*) FROM clean_orders WHERE amount IS NULL)
UNION ALL SELECT 'null_before_order_id', (SELECT count(*) FROM ro WHERE order_id IS NULL)
UNION ALL SELECT 'null_before_customer_id', (SELECT count(*) FROM ro WHERE customer_id IS NULL)
UNION ALL SELECT 'null_before_product', (SELECT count(*) FROM ro WHERE product IS NULL)
UNION ALL SELECT 'null_before_amount', (SELECT count(*) FROM ro WHERE amount IS NULL)
UNION ALL SELECT 'null_before_order_date', (SELECT count(*) FROM ro WHERE order_date IS NULL)
UNION ALL SELECT 'null_before_status', (SELECT count(*) FROM ro WHERE status IS NULL)
UNION ALL SELECT 'null_after_order_id', (SELECT count(*) FROM clean_orders WHERE order_id IS NULL)
UNION ALL SELECT 'null_after_customer_id', (SELECT count(*) FROM clean_orders WHERE customer_id IS NULL)
UNION ALL SELECT 'null_after_product', (SELECT count(*) FROM clean_orders WHERE product IS NULL)
UNION ALL SELECT 'null_after_amount', (SELECT count(*) FROM clean_orders WHERE amount IS NULL)
UNION ALL SELECT 'null_after_order_date', (SELECT count(*) FROM clean_orders WHERE order_date IS NULL)
UNION ALL SELECT 'null_after_status', (SELECT count(*) FROM clean_orders WHERE status IS NULL)
