SELECT strftime(invoice_date, '%Y-%m') AS month,
       sum(line_total) AS revenue, sum(line_total::DECIMAL(38, 2) - cost_total) AS gross_profit,
       count(DISTINCT invoice_id) AS orders, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT product_id) AS products_sold, bool_or(posted_at >= TIMESTAMP '2025-06-01') AS refreshed
FROM fact_sales
GROUP BY ALL
