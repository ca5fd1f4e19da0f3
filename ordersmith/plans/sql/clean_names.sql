-- Distinct non-null stored name texts and their clean name.
SELECT raw_value, nullif(@STRIP(t)@, '') AS name
FROM (SELECT DISTINCT name AS raw_value, @NULL_TOKEN(name)@ AS t FROM raw_customers WHERE name IS NOT NULL)
