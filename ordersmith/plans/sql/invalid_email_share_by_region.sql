-- Share of invalid emails per region.
SELECT region, count(*) AS customers, count(*) FILTER (WHERE NOT is_valid_email) AS invalid_emails,
       (count(*) FILTER (WHERE NOT is_valid_email)) / count(*) AS invalid_share
FROM clean_customers GROUP BY region
