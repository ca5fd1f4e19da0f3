-- Clean orders with no known customer or no catalog product.
SELECT order_id, customer_id, product, no_customer, no_product FROM (
    SELECT o.order_id, o.customer_id, o.product,
           NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id) AS no_customer,
           NOT EXISTS (SELECT 1 FROM pr p WHERE p.product_name = o.product) AS no_product
    FROM clean_orders o)
WHERE no_customer OR no_product
