SELECT (3 - grouping(category) - grouping(subcategory) - grouping(product_id))::INT AS depth,
       category, subcategory, product_id, count(*) AS line_count, count(DISTINCT invoice_id) AS orders,
       sum(line_total) AS revenue, sum(line_total::DECIMAL(38, 2) - cost_total) AS gross_profit
FROM fact_sales LEFT JOIN dim_product USING (product_id)
GROUP BY ROLLUP (category, subcategory, product_id)
