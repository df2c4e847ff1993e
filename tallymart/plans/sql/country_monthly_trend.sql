SELECT strftime(invoice_date, '%Y-%m') AS month, country_code, sum(line_total) AS revenue,
       count(DISTINCT customer_id) AS active_customers, revenue / active_customers AS revenue_per_customer
FROM fact_sales JOIN dim_customer USING (customer_id)
GROUP BY 1, 2
ORDER BY month NULLS FIRST, country_code NULLS FIRST
