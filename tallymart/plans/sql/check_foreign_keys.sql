WITH used AS (
    UNPIVOT (SELECT customer_id, product_id, rep_id, date_key::TEXT AS date_key, line_total FROM fact_sales)
    ON customer_id, product_id, rep_id, date_key INTO NAME column_name VALUE key_value
), known(column_name, key_value) AS (
    SELECT 'customer_id', customer_id FROM dim_customer
    UNION ALL SELECT 'product_id', product_id FROM dim_product
    UNION ALL SELECT 'rep_id', rep_id FROM dim_sales_rep
    UNION ALL
    SELECT 'date_key', strftime(range, '%Y%m%d') FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY)
)
SELECT column_name, key_value, count(*) AS line_count, sum(line_total) AS revenue
FROM used ANTI JOIN known USING (column_name, key_value)
GROUP BY ALL
