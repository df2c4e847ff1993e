WITH purchases AS (
    SELECT *, min(invoice_date) OVER (PARTITION BY customer_id) AS joined, max(invoice_date) OVER () AS latest,
           strftime(joined, '%Y-%m') AS cohort_month, date_diff('month', joined, invoice_date) AS age
    FROM fact_sales WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, max(date_diff('month', joined, latest))))::INT AS month_n
    FROM purchases GROUP BY cohort_month
)
SELECT cohort_month, month_n, cohort_size,
       coalesce(sum(line_total) FILTER (age = month_n), 0) AS revenue,
       coalesce(sum(line_total) FILTER (age <= month_n), 0) AS cumulative_revenue,
       cumulative_revenue / cohort_size AS value_per_customer
FROM grid JOIN purchases USING (cohort_month)
GROUP BY 1, 2, 3
