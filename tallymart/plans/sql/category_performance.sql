SELECT category, count(DISTINCT product_id) AS products, sum(line_total) AS revenue,
       sum(line_total::DECIMAL(38, 2) - cost_total) AS gross_profit,
       round(gross_profit * 100000 / nullif(revenue * 100, 0)) / 10 AS margin_pct, sum(quantity)::BIGINT AS units_sold,
       (round(revenue * 100 / nullif(count(DISTINCT invoice_id), 0)) / 100)::DECIMAL(38, 2) AS avg_order_value,
       (rank() OVER (ORDER BY revenue DESC NULLS LAST))::INT AS revenue_rank
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY category
ORDER BY revenue_rank, category NULLS FIRST
