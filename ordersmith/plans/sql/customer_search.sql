-- Top customers whose name or region contains 'an', ignoring case.
SELECT customer_id, name, region, total_spend, churned FROM top_customers_r
WHERE coalesce(contains(lower(name), 'an') OR contains(lower(region), 'an'), false)
ORDER BY total_spend DESC, customer_id
