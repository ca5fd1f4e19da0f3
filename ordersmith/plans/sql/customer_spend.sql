-- Completed spend of every known customer.
SELECT customer_id, name, region, total_spend, num_orders FROM customer_spend_all
