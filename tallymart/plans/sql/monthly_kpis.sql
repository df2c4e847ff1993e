SELECT year(invoice_date)::TEXT AS year, month(invoice_date)::INT AS month,
       sum(line_total) AS revenue, sum(line_total::DECIMAL(38, 2) - cost_total) AS gross_profit,
       round(gross_profit * 100000 / nullif(revenue * 100, 0)) / 10 AS margin_pct,
       count(DISTINCT invoice_id) AS orders, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT product_id) AS products_sold, sum(quantity)::BIGINT AS units_sold,
       (round(revenue * 100 / nullif(orders, 0)) / 100)::DECIMAL(38, 2) AS avg_order_value
FROM fact_sales
GROUP BY 1, 2
