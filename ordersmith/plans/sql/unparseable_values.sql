-- Non-null raw dates and amounts that cleaning could not parse.
SELECT 'raw_orders' AS source, 'order_date' AS column_name, order_id AS record_id, raw_order_date AS raw_value
FROM kept_orders WHERE raw_order_date IS NOT NULL AND order_date IS NULL
UNION ALL
SELECT 'raw_orders', 'amount', order_id, raw_amount FROM kept_orders WHERE raw_amount IS NOT NULL AND amount IS NULL
UNION ALL
SELECT 'raw_customers', 'signup_date', customer_id, signup_date FROM rc
WHERE signup_date IS NOT NULL AND @SIGNUP_TS(signup_date)@ IS NULL
