-- Null counts per column of the raw tables as read.
SELECT 'raw_orders' AS table_name, column_name, null_count, (SELECT count(*) FROM ro) AS row_count FROM (
    SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM ro
    UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM ro
    UNION ALL SELECT 'product', count(*) FILTER (WHERE product IS NULL) FROM ro
    UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL) FROM ro
    UNION ALL SELECT 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM ro
    UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM ro
    UNION ALL SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL) FROM ro)
UNION ALL
SELECT 'raw_customers', column_name, null_count, (SELECT count(*) FROM rc) FROM (
    SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM rc
    UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM rc
    UNION ALL SELECT 'email', count(*) FILTER (WHERE email IS NULL) FROM rc
    UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM rc
    UNION ALL SELECT 'signup_date', count(*) FILTER (WHERE signup_date IS NULL) FROM rc
    UNION ALL SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL) FROM rc)
UNION ALL
SELECT 'products', column_name, null_count, (SELECT count(*) FROM pr) FROM (
    SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM pr
    UNION ALL SELECT 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM pr
    UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL) FROM pr
    UNION ALL SELECT 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM pr)
