-- The product catalog with null tokens as null.
SELECT product_id, product_name, category, unit_price FROM pr
