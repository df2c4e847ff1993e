SELECT category, product_name, sum(line_total) AS revenue, sum(quantity)::BIGINT AS units
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_name NULLS FIRST) <= 5
ORDER BY category NULLS FIRST, revenue DESC NULLS LAST, product_name NULLS FIRST
