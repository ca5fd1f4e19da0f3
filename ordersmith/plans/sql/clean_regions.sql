-- Distinct stored region texts and their clean region.
SELECT raw_value, coalesce(nullif(@STRIP(t)@, ''), 'Unknown') AS region
FROM (SELECT DISTINCT region AS raw_value, @NULL_TOKEN(region)@ AS t FROM raw_customers)
