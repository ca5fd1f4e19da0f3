-- Dated clean orders per month and status, with the share of the month.
SELECT order_year_month, status, num_orders, num_orders / sum(num_orders) OVER (PARTITION BY order_year_month) AS share
FROM (SELECT order_year_month, status, count(*) AS num_orders FROM clean_orders
      WHERE order_year_month IS NOT NULL GROUP BY order_year_month, status)
