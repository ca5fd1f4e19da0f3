-- Customer ids with two or more raw rows.
SELECT customer_id, count(*) AS raw_rows, count(*) - 1 AS rows_removed, count(DISTINCT ts) AS distinct_signup_dates
FROM (SELECT customer_id, @SIGNUP_TS(signup_date)@ AS ts FROM rc)
GROUP BY customer_id HAVING count(*) >= 2
