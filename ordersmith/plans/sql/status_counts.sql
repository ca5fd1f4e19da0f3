-- Clean orders per normalized status.
SELECT status, count(*) AS num_orders FROM clean_orders GROUP BY status
