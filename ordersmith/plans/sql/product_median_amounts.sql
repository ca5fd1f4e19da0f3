-- Exact median amount per product text.
SELECT product, median_amount, CAST(amounts AS BIGINT) AS amounts FROM product_medians
