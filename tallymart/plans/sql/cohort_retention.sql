WITH purchases AS (
    SELECT customer_id, invoice_date, min(invoice_date) OVER (PARTITION BY customer_id) AS joined
    FROM fact_sales WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), aged AS (
    SELECT customer_id, strftime(joined, '%Y-%m') AS cohort_month,
           count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size,
           date_diff('month', joined, invoice_date)::INT AS month_n
    FROM purchases
)
SELECT cohort_month, cohort_size, month_n, count(DISTINCT customer_id) AS active_customers,
       round(active_customers * 1000 / cohort_size) / 10 AS retention_pct
FROM aged
WHERE month_n <= 11
GROUP BY 1, 2, 3
ORDER BY cohort_month, month_n
