-- Per customer id, the raw row with the latest parsed sign-up time.
SELECT customer_id, name, email, region, signup_date, received_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY @SIGNUP_TS(signup_date)@ DESC NULLS LAST, nullif(@STRIP(name)@, '') ASC NULLS LAST,
                 lower(@STRIP(email)@) ASC NULLS LAST, coalesce(nullif(@STRIP(region)@, ''), 'Unknown') ASC NULLS LAST,
                 name ASC NULLS LAST, email ASC NULLS LAST, region ASC NULLS LAST,
                 signup_date ASC NULLS LAST, received_at ASC NULLS LAST
    ) AS rn
    FROM rc
) WHERE rn = 1
