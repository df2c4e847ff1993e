WITH keyed(invoice_date, line_total, dimension, id, known) AS (
    SELECT invoice_date, line_total, 'customer', customer_id, dim_customer.customer_id IS NOT NULL
    FROM fact_sales LEFT JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT invoice_date, line_total, 'product', product_id, dim_product.product_id IS NOT NULL
    FROM fact_sales LEFT JOIN dim_product USING (product_id)
    UNION ALL
    SELECT invoice_date, line_total, 'rep', rep_id, dim_sales_rep.rep_id IS NOT NULL
    FROM fact_sales LEFT JOIN dim_sales_rep USING (rep_id)
)
SELECT strftime(invoice_date, '%Y-%m') AS month, dimension, coalesce(sum(line_total), 0) AS total_revenue,
       coalesce(sum(line_total) FILTER (known), 0) AS matched_revenue,
       coalesce(sum(line_total) FILTER (id IS NULL), 0) AS null_key_revenue,
       coalesce(sum(line_total) FILTER (id IS NOT NULL AND NOT known), 0) AS unknown_key_revenue,
       count(*) FILTER (NOT known) AS unmatched_lines
FROM keyed
GROUP BY ALL
