WITH months AS (
    SELECT product_id, year(invoice_date)::INT AS year, month(invoice_date)::INT AS month, sum(line_total) AS revenue
    FROM fact_sales WHERE product_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL
)
SELECT *, round((revenue - prev_year_revenue) * 100000 / nullif(prev_year_revenue * 100, 0)) / 10 AS yoy_growth_pct,
       sum(revenue) OVER (PARTITION BY product_id, year ORDER BY month) AS ytd_revenue
FROM months
LEFT JOIN (SELECT product_id, year + 1 AS year, month, revenue AS prev_year_revenue FROM months)
    USING (product_id, year, month)
