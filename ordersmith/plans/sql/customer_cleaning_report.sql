-- Customer cleaning metrics.
SELECT 'rows_before' AS metric, (SELECT count(*) FROM rc) AS value
UNION ALL SELECT 'rows_after', (SELECT count(*) FROM clean_customers)
UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM rc) - (SELECT count(*) FROM clean_customers)
UNION ALL SELECT 'invalid_emails', (SELECT count(*) FROM clean_customers WHERE NOT is_valid_email)
UNION ALL SELECT 'null_before_customer_id', (SELECT count(*) FROM rc WHERE customer_id IS NULL)
UNION ALL SELECT 'null_before_name', (SELECT count(*) FROM rc WHERE name IS NULL)
UNION ALL SELECT 'null_before_email', (SELECT count(*) FROM rc WHERE email IS NULL)
UNION ALL SELECT 'null_before_region', (SELECT count(*) FROM rc WHERE region IS NULL)
UNION ALL SELECT 'null_before_signup_date', (SELECT count(*) FROM rc WHERE signup_date IS NULL)
UNION ALL SELECT 'null_after_customer_id', (SELECT count(*) FROM clean_customers WHERE customer_id IS NULL)
UNION ALL SELECT 'null_after_name', (SELECT count(*) FROM clean_customers WHERE name IS NULL)
UNION ALL SELECT 'null_after_email', (SELECT count(*) FROM clean_customers WHERE email IS NULL)
UNION ALL SELECT 'null_after_region', (SELECT count(*) FROM clean_customers WHERE region IS NULL)
UNION ALL SELECT 'null_after_signup_date', (SELECT count(*) FROM clean_customers WHERE signup_date IS NULL)
