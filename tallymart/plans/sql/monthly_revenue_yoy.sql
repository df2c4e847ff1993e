SELECT year, month, revenue, cost, revenue - cost AS gross_profit, order_count, active_customers,
       round(gross_profit * 100000 / nullif(revenue * 100, 0)) / 10 AS margin_pct,
       lag(revenue, 12) OVER in_time AS prev_year_revenue,
       round((revenue - prev_year_revenue) * 100000 / nullif(prev_year_revenue * 100, 0)) / 10 AS yoy_growth_pct
FROM (
    SELECT year(invoice_date)::TEXT AS year, month(invoice_date)::INT AS month,
           sum(line_total) AS revenue, sum(cost_total) AS cost,
           count(DISTINCT invoice_id) AS order_count, count(DISTINCT customer_id) AS active_customers
    FROM fact_sales GROUP BY ALL
)
WINDOW in_time AS (ORDER BY year NULLS FIRST, month)
ORDER BY year NULLS FIRST, month
