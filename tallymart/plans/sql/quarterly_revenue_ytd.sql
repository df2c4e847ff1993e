SELECT year(invoice_date)::TEXT AS year, 'Q' || quarter(invoice_date) AS quarter,
       sum(line_total) AS revenue, revenue - sum(cost_total) AS gross_profit,
       count(DISTINCT customer_id) AS customers,
       sum(sum(line_total)) OVER (PARTITION BY year ORDER BY quarter) AS ytd_revenue,
       round(gross_profit * 100000 / nullif(revenue * 100, 0)) / 10 AS margin_pct
FROM fact_sales
GROUP BY 1, 2
ORDER BY year NULLS FIRST, quarter
