-- Kept rows with parsed and imputed amounts.
SELECT order_id, product, parsed_amount, amount, parsed_amount IS NULL AND amount IS NOT NULL AS imputed
FROM imputed_orders
