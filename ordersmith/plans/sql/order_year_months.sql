-- Clean orders per month bucket, undated included.
SELECT order_year_month, count(*) AS num_orders FROM clean_orders GROUP BY order_year_month
