SELECT strftime(invoice_date, '%Y-%m') AS month,
       sum(line_total) AS revenue, sum(line_total::DECIMAL(38, 2) - cost_total) AS profit,
       count(DISTINCT invoice_id) AS orders, count(DISTINCT customer_id) AS customers,
       (round(revenue * 100 / nullif(orders, 0)) / 100)::DECIMAL(38, 2) AS aov,
       lag(sum(line_total)) OVER (ORDER BY month NULLS FIRST) AS prev_month_revenue,
       round((revenue - prev_month_revenue) * 100000 / nullif(prev_month_revenue * 100, 0)) / 10 AS mom_growth_pct
FROM fact_sales
GROUP BY 1
ORDER BY month NULLS FIRST
