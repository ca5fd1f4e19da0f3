-- Distinct stored status texts and their normalized status.
SELECT raw_value, @STATUS(raw_value)@ AS status FROM (SELECT DISTINCT status AS raw_value FROM raw_orders)
