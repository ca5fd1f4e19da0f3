-- Distinct customer ids on clean orders and whether each is known.
SELECT o.customer_id, c.customer_id IS NOT NULL AS known
FROM (SELECT DISTINCT customer_id FROM clean_orders WHERE customer_id IS NOT NULL) o
LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
