SELECT *, lag(month) OVER in_time AS prev_month, lag(revenue) OVER in_time AS prev_revenue,
       lead(month) OVER in_time AS next_month, lead(revenue) OVER in_time AS next_revenue
FROM (
    SELECT customer_id, strftime(invoice_date, '%Y-%m') AS month, sum(line_total) AS revenue
    FROM fact_sales WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY customer_id ORDER BY month)
