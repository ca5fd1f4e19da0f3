-- Distinct ordering customers per region.
SELECT c.region, count(*) AS num_customers
FROM (SELECT DISTINCT customer_id FROM clean_orders WHERE customer_id IS NOT NULL) o
JOIN clean_customers c ON o.customer_id = c.customer_id
GROUP BY c.region
