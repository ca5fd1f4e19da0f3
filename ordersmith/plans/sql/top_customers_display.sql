-- Top customers as displayed.
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS INTEGER) AS rank, customer_id,
       coalesce(name, '—') AS name_label, coalesce(region, '—') AS region_label,
       @MONEY_TEXT(total_spend)@ AS spend_text,
       CASE WHEN churned THEN 'Churned' ELSE 'Active' END AS status_text
FROM top_customers_r
