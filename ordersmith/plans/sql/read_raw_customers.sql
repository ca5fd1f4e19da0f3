-- The raw customer register with null tokens as null.
SELECT customer_id, name, email, region, signup_date, received_at FROM rc
