SELECT *, (round(sum(revenue * 100) OVER recent / count(revenue) OVER recent) / 100)::DECIMAL(38, 2) AS moving_avg_3m
FROM (
    SELECT strftime(invoice_date, '%Y-%m') AS month, category, sum(line_total) AS revenue
    FROM fact_sales JOIN dim_product USING (product_id) GROUP BY ALL
)
WINDOW recent AS (PARTITION BY category ORDER BY month NULLS FIRST ROWS 2 PRECEDING)
ORDER BY category NULLS FIRST, month NULLS FIRST
