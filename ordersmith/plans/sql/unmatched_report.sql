-- Orders without a customer, and enriched rows without a catalog category.
SELECT (SELECT count(*) FROM orders_customers WHERE name IS NULL) AS orders_without_customer,
       (SELECT count(*) FROM enriched WHERE category IS NULL) AS orders_without_product
