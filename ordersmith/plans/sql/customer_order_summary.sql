-- Order summary per clean customer.
SELECT c.customer_id, c.region,
       coalesce(s.num_orders, 0) AS num_orders, coalesce(s.completed_orders, 0) AS completed_orders,
       coalesce(s.completed_spend, 0.0) AS completed_spend, s.first_order_date, s.last_order_date,
       NOT coalesce(s.last_completed_date >= CAST(l.churn_cutoff AS DATE), false) AS churned
FROM clean_customers c
LEFT JOIN (
    SELECT customer_id, count(*) AS num_orders, count(*) FILTER (WHERE status = 'completed') AS completed_orders,
           @MONEY_SUM(completed_amount)@ AS completed_spend, min(order_date) AS first_order_date,
           max(order_date) AS last_order_date, max(order_date) FILTER (WHERE status = 'completed') AS last_completed_date
    FROM (SELECT *, CASE WHEN status = 'completed' THEN amount END AS completed_amount FROM clean_orders)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
) s ON c.customer_id = s.customer_id, latest l
