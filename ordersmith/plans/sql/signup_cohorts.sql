-- Clean customers per sign-up month.
SELECT strftime(c.signup_date, '%Y-%m') AS signup_month, count(*) AS customers,
       count(*) FILTER (WHERE c.is_valid_email) AS valid_emails,
       count(*) FILTER (WHERE o.customer_id IS NOT NULL) AS ordering_customers
FROM clean_customers c
LEFT JOIN (SELECT DISTINCT customer_id FROM clean_orders WHERE customer_id IS NOT NULL) o ON c.customer_id = o.customer_id
GROUP BY 1
