SELECT invoice_date, category, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(line_total) AS revenue, sum(line_total::DECIMAL(38, 2) - cost_total) AS gross_profit
FROM fact_sales LEFT JOIN dim_product USING (product_id)
GROUP BY ALL
