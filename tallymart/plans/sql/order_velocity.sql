SELECT month, count(DISTINCT invoice_id) AS total_orders,
       (round(sum(value) * 100 / count(value)) / 100)::DECIMAL(38, 2) AS avg_order_value,
       round(sum(items) * 10 / count(*)) / 10 AS avg_items_per_order,
       count(DISTINCT customer_id) AS unique_buyers, sum(value) AS total_revenue
FROM (
    SELECT strftime(invoice_date, '%Y-%m') AS month, customer_id, invoice_id,
           sum(line_total) AS value, count(DISTINCT product_id) AS items
    FROM fact_sales GROUP BY ALL
)
GROUP BY ALL
ORDER BY month NULLS FIRST
