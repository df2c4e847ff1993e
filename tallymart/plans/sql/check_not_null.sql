SELECT 'dim_customer' AS table_name, 'customer_name' AS column_name, customer_id AS row_id
FROM dim_customer WHERE customer_name IS NULL
UNION ALL
SELECT 'dim_product', 'product_name', product_id FROM dim_product WHERE product_name IS NULL
