-- The latest order date and the churn cutoff.
SELECT CAST(latest_order_date AS DATE) AS latest_order_date, CAST(churn_cutoff AS DATE) AS churn_cutoff FROM latest
