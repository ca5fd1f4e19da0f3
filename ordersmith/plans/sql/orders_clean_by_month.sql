-- Rows per month partition of the stored clean orders.
SELECT order_year_month, count(*) AS rows FROM clean_orders GROUP BY order_year_month
