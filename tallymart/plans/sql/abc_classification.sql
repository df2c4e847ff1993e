WITH sold AS (
    SELECT product_id, sum(line_total) AS revenue, sum(line_total::DECIMAL(38, 2) - cost_total) AS margin,
           sum(quantity)::BIGINT AS total_units, count(DISTINCT invoice_id) AS order_count,
           sum(sum(line_total)) OVER (ORDER BY sum(line_total) DESC NULLS LAST) * 100000
               / nullif(sum(sum(line_total)) OVER () * 100, 0) AS per_mille
    FROM fact_sales SEMI JOIN dim_product USING (product_id)
    GROUP BY product_id
)
SELECT product_id, product_name, category, revenue, margin,
       round(margin * 100000 / nullif(revenue * 100, 0)) / 10 AS margin_pct, total_units, order_count,
       round(per_mille) / 10 AS cumulative_pct, if(per_mille <= 800, 'A', if(per_mille <= 950, 'B', 'C')) AS abc_class
FROM sold JOIN dim_product USING (product_id)
ORDER BY revenue DESC NULLS LAST, product_id
