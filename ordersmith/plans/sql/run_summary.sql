-- Latest order date, churn cutoff and report row counts.
SELECT CAST(l.latest_order_date AS DATE) AS latest_order_date, CAST(l.churn_cutoff AS DATE) AS churn_cutoff,
       (SELECT count(*) FROM monthly_revenue_r) AS monthly_revenue_rows,
       (SELECT count(*) FROM top_customers_r) AS top_customers_rows,
       (SELECT count(*) FROM category_performance_r) AS category_performance_rows,
       (SELECT count(*) FROM regional_analysis_r) AS regional_analysis_rows
FROM latest l
