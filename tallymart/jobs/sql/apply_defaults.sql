SELECT 'dim_customer' AS table_name, 'credit_limit' AS column_name, count(*) AS row_count,
       count(*) - count(credit_limit) AS filled_rows, count(*) FILTER (coalesce(credit_limit, 0) = 0) AS default_rows
FROM dim_customer
UNION ALL
SELECT 'dim_product', 'is_active', count(*), count(*) - count(is_active), count(*) FILTER (coalesce(is_active, 1) = 1)
FROM dim_product
UNION ALL
SELECT 'fact_sales', 'discount_pct', count(*), count(*) - count(discount_pct),
       count(*) FILTER (coalesce(discount_pct, 0) = 0)
FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'currency', count(*), count(*) - count(currency),
       count(*) FILTER (coalesce(currency, 'EUR') = 'EUR')
FROM fact_sales
UNION ALL
SELECT 'fact_budget', 'currency', count(*), count(*) - count(currency),
       count(*) FILTER (coalesce(currency, 'EUR') = 'EUR')
FROM fact_budget
