FROM (
    SELECT 'dim_customer', 'key', 'customer_id', count(*) - count(DISTINCT customer_id) FROM dim_customer
    UNION ALL SELECT 'dim_product', 'key', 'product_id', count(*) - count(DISTINCT product_id) FROM dim_product
    UNION ALL SELECT 'dim_sales_rep', 'key', 'rep_id', count(*) - count(DISTINCT rep_id) FROM dim_sales_rep
    UNION ALL
    SELECT 'fact_budget', 'key', 'year, month, category, region',
           count(*) - count(DISTINCT (year, month, category, region))
               FILTER (year || month || category || region NOTNULL)
    FROM fact_budget
    UNION ALL SELECT 'dim_customer', 'not null', 'customer_name', count(*) - count(customer_name) FROM dim_customer
    UNION ALL SELECT 'dim_product', 'not null', 'product_name', count(*) - count(product_name) FROM dim_product
    UNION ALL
    SELECT 'dim_customer', 'allowed values', 'country_code', count(*)
    FROM dim_customer WHERE country_code NOT IN ('DE', 'AT', 'CH')
    UNION ALL
    SELECT 'dim_customer', 'allowed values', 'segment', count(*)
    FROM dim_customer WHERE segment NOT IN ('Enterprise', 'Mittelstand', 'Kleinunternehmen', 'Privatkunde')
    UNION ALL
    SELECT 'fact_sales', 'foreign key', 'customer_id', count(customer_id)
    FROM fact_sales ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'fact_sales', 'foreign key', 'product_id', count(product_id)
    FROM fact_sales ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'fact_sales', 'foreign key', 'rep_id', count(rep_id) FROM fact_sales ANTI JOIN dim_sales_rep USING (rep_id)
    UNION ALL
    SELECT 'fact_sales', 'foreign key', 'date_key', count(date_key)
    FROM fact_sales ANTI JOIN range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS days(day)
        ON date_key = strftime(day, '%Y%m%d')::INT
) AS findings(table_name, constraint_kind, column_name, broken_rows)
WHERE broken_rows > 0
