-- Shared common table expressions: the raw tables as read, clean orders, clean customers
-- and the enriched orders. Macros such as @STRIP(x)@ expand to DuckDB expressions built
-- from the library's own constants (white space, null tokens, date formats).
ro AS (
    SELECT @NULL_TOKEN(order_id)@ AS order_id, @NULL_TOKEN(customer_id)@ AS customer_id,
           @NULL_TOKEN(product)@ AS product, @NULL_TOKEN(amount)@ AS amount,
           @NULL_TOKEN(order_date)@ AS order_date, @NULL_TOKEN(status)@ AS status, received_at
    FROM raw_orders
),
rc AS (
    SELECT @NULL_TOKEN(customer_id)@ AS customer_id, @NULL_TOKEN(name)@ AS name,
           @NULL_TOKEN(email)@ AS email, @NULL_TOKEN(region)@ AS region,
           @NULL_TOKEN(signup_date)@ AS signup_date, received_at
    FROM raw_customers
),
pr AS (
    SELECT @NULL_TOKEN(product_id)@ AS product_id, @NULL_TOKEN(product_name)@ AS product_name,
           @NULL_TOKEN(category)@ AS category, unit_price
    FROM products
),
kept_stripped AS (
    SELECT *, @STRIP(amount)@ AS amount_s, @STRIP(order_date)@ AS order_date_s
    FROM ro
    WHERE order_id IS NOT NULL OR customer_id IS NOT NULL
),
kept_orders AS (
    SELECT order_id, customer_id, product,
           @AMOUNT(amount_s)@ AS amount,
           @ORDER_DATE(order_date_s)@ AS order_date,
           @STATUS(status)@ AS status,
           amount AS raw_amount, order_date AS raw_order_date
    FROM kept_stripped
),
product_medians AS (
    SELECT product, median(amount) AS median_amount, count(amount) AS amounts
    FROM kept_orders
    WHERE product IS NOT NULL
    GROUP BY product
),
imputed_orders AS (
    SELECT k.order_id, k.customer_id, k.product, k.amount AS parsed_amount,
           coalesce(k.amount, m.median_amount) AS amount, k.order_date, k.status
    FROM kept_orders k LEFT JOIN product_medians m ON k.product = m.product
),
clean_orders AS (
    SELECT order_id, customer_id, product, amount, order_date, status,
           strftime(order_date, '%Y-%m') AS order_year_month
    FROM imputed_orders
),
customer_prepared AS (
    SELECT customer_id,
           nullif(@STRIP(name)@, '') AS name,
           lower(@STRIP(email)@) AS email,
           coalesce(nullif(@STRIP(region)@, ''), 'Unknown') AS region,
           @SIGNUP_TS(signup_date)@ AS signup_ts
    FROM rc
),
clean_customers AS (
    SELECT customer_id, name, email, region, CAST(signup_ts AS DATE) AS signup_date,
           @VALID_EMAIL(email)@ AS is_valid_email
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY signup_ts DESC NULLS LAST, name ASC NULLS LAST, email ASC NULLS LAST, region ASC NULLS LAST
        ) AS rn
        FROM customer_prepared
    )
    WHERE rn = 1
),
orders_customers AS (
    SELECT o.*, c.name, c.email, c.region, c.signup_date, c.is_valid_email
    FROM clean_orders o LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
),
enriched AS (
    SELECT oc.*, p.product_id, p.product_name, p.category, p.unit_price
    FROM orders_customers oc LEFT JOIN pr p ON oc.product = p.product_name
),
completed_enriched AS (
    SELECT * FROM enriched WHERE status = 'completed'
),
latest AS (
    SELECT max(order_date) AS latest_order_date, max(order_date) - INTERVAL 90 DAY AS churn_cutoff
    FROM clean_orders
),
customer_spend_all AS (
    SELECT customer_id, name, region, @MONEY_SUM(amount)@ AS total_spend,
           count(order_id) AS num_orders, max(order_date) AS last_completed_date
    FROM completed_enriched
    WHERE customer_id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL
    GROUP BY customer_id, name, region
),
monthly_revenue_r AS (
    SELECT order_year_month, @MONEY_SUM(amount)@ AS total_revenue
    FROM completed_enriched
    WHERE order_year_month IS NOT NULL
    GROUP BY order_year_month
),
top_customers_r AS (
    SELECT s.customer_id, s.name, s.region, s.total_spend,
           NOT coalesce(CAST(s.last_completed_date AS DATE) >= CAST(l.churn_cutoff AS DATE), false) AS churned
    FROM (SELECT * FROM customer_spend_all ORDER BY total_spend DESC, customer_id ASC LIMIT 10) s, latest l
),
category_r AS (
    SELECT category, @MONEY_SUM(amount)@ AS total_revenue_raw,
           @MONEY_SUM(amount)@ / nullif(count(amount), 0) AS avg_raw,
           count(order_id) AS num_orders
    FROM completed_enriched
    WHERE category IS NOT NULL
    GROUP BY category
),
category_performance_r AS (
    SELECT category, @ROUND2(total_revenue_raw)@ AS total_revenue, @ROUND2(avg_raw)@ AS avg_order_value,
           CAST(num_orders AS BIGINT) AS num_orders, total_revenue_raw
    FROM category_r
),
region_r AS (
    SELECT region, count(order_id) AS num_orders, @MONEY_SUM(amount)@ AS total_revenue_raw,
           count(DISTINCT customer_id) AS num_customers
    FROM enriched
    WHERE region IS NOT NULL
    GROUP BY region
),
regional_analysis_r AS (
    SELECT region, CAST(num_orders AS BIGINT) AS num_orders, @ROUND2(total_revenue_raw)@ AS total_revenue,
           CAST(num_customers AS BIGINT) AS num_customers,
           round_even(total_revenue_raw / nullif(num_customers, 0) * 100, 0) / 100 AS avg_revenue_per_customer
    FROM region_r
)
