WITH purchases AS (
    SELECT DISTINCT customer_id, invoice_date FROM fact_sales WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE AS day FROM purchases
)
SELECT day, count(*) FILTER (idle < 1) AS active_1d, count(*) FILTER (idle < 30) AS active_30d,
       count(*) FILTER (idle < 90) AS active_90d, count(*) FILTER (idle < 365) AS active_365d
FROM (
    SELECT day, customer_id, day - max(invoice_date) AS idle
    FROM days JOIN purchases ON invoice_date <= day GROUP BY 1, 2
)
GROUP BY day
