-- Order ids on two or more clean rows.
SELECT order_id, count(*) AS num_rows, count(DISTINCT status) AS distinct_statuses,
       count(DISTINCT (order_id, customer_id, product, amount, order_date, status, order_year_month)) = 1 AS identical
FROM clean_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
