-- Distinct stored email texts, normalized and validated.
SELECT raw_value, email, @VALID_EMAIL(email)@ AS is_valid_email
FROM (SELECT raw_value, lower(@STRIP(t)@) AS email
      FROM (SELECT DISTINCT email AS raw_value, @NULL_TOKEN(email)@ AS t FROM raw_customers))
