-- One clean row per customer id.
SELECT customer_id, name, email, region, signup_date, is_valid_email FROM clean_customers
