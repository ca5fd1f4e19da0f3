-- Distinct non-null sign-up texts, their times and days.
SELECT raw_value, ts AS signup_ts, CAST(ts AS DATE) AS signup_date
FROM (SELECT DISTINCT signup_date AS raw_value, @SIGNUP_TS(signup_date)@ AS ts FROM rc WHERE signup_date IS NOT NULL)
