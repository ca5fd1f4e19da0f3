-- Churn flag per clean customer.
SELECT c.customer_id, s.last_completed_date,
       NOT coalesce(s.last_completed_date >= CAST(l.churn_cutoff AS DATE), false) AS churned
FROM clean_customers c
LEFT JOIN (SELECT customer_id, max(order_date) AS last_completed_date FROM clean_orders
           WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY customer_id) s
  ON c.customer_id = s.customer_id, latest l
