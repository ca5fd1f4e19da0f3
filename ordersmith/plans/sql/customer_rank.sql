-- Top customers numbered from 1.
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS INTEGER) AS rank,
       customer_id, name, region, total_spend, churned
FROM top_customers_r
