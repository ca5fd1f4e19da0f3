-- Distinct non-null order-date texts and their dates.
SELECT raw_value, @ORDER_DATE(s)@ AS order_date
FROM (SELECT DISTINCT order_date AS raw_value, @STRIP(order_date)@ AS s FROM ro WHERE order_date IS NOT NULL)
