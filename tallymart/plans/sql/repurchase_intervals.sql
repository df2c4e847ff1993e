WITH gaps AS (
    SELECT customer_id,
           (invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date))::INT AS gap
    FROM (SELECT DISTINCT customer_id, invoice_date FROM fact_sales WHERE invoice_date IS NOT NULL)
    QUALIFY gap IS NOT NULL
)
SELECT country_code, segment, count(DISTINCT customer_id) AS repeat_customers, count(*) AS gaps, avg(gap) AS mean_days,
       quantile_disc(gap, 0.5) AS median_days, quantile_disc(gap, 0.9) AS p90_days, max(gap) AS max_days
FROM gaps JOIN dim_customer USING (customer_id)
GROUP BY ALL
