SELECT 'v_sales_enriched' AS view_name, 34 AS column_count, count(*) AS row_count, sum(line_total) AS revenue
FROM fact_sales
UNION ALL
SELECT 'v_monthly_kpis', 10, count(DISTINCT [date_trunc('month', invoice_date)]), sum(line_total) FROM fact_sales
UNION ALL
SELECT 'v_customer_360', 15, count(DISTINCT customer_id), sum(line_total)
FROM dim_customer LEFT JOIN fact_sales USING (customer_id)
UNION ALL
SELECT 'v_product_performance', 13, count(DISTINCT product_id), sum(line_total)
FROM dim_product LEFT JOIN fact_sales USING (product_id)
