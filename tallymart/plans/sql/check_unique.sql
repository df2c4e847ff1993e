WITH keys(table_name, key) AS (
    SELECT 'dim_customer', [customer_id] FROM dim_customer
    UNION ALL SELECT 'dim_product', [product_id] FROM dim_product
    UNION ALL SELECT 'dim_sales_rep', [rep_id] FROM dim_sales_rep
    UNION ALL SELECT 'fact_budget', [year::TEXT, month::TEXT, category, region] FROM fact_budget
    UNION ALL SELECT 'invoice_feed', [message_id::TEXT] FROM invoice_feed
    UNION ALL SELECT 'customer_updates', [update_id::TEXT] FROM customer_updates
), numbered AS (
    SELECT *, list_count(key) = len(key) AS complete, row_number() OVER (PARTITION BY table_name, key) AS copy FROM keys
), tables AS (
    SELECT unnest(['dim_customer', 'dim_product', 'dim_sales_rep', 'fact_budget', 'invoice_feed', 'customer_updates'])
        AS table_name
)
SELECT table_name, count(key) AS row_count, count(*) FILTER (NOT complete) AS null_key_rows,
       count(*) FILTER (complete AND copy = 2) AS repeated_keys,
       count(*) FILTER (complete AND copy > 1) AS surplus_rows,
       null_key_rows + repeated_keys = 0 AS passed
FROM tables LEFT JOIN numbered USING (table_name)
GROUP BY table_name
