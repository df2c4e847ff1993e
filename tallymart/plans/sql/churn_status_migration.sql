WITH statuses(status, most_days) AS (VALUES
    ('Active (0-30 days)', 30), ('Warm (31-90 days)', 90), ('Cooling (91-180 days)', 180),
    ('At Risk (181-365 days)', 365), ('Churned (365+ days)', 2147483647)
), purchases AS (
    SELECT DISTINCT customer_id, invoice_date FROM fact_sales WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), month_ends AS (
    SELECT DISTINCT last_day(unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))) AS month_end
    FROM purchases
), idleness AS (
    SELECT month_end, customer_id, month_end - max(invoice_date) AS idle
    FROM month_ends JOIN purchases ON invoice_date <= month_end GROUP BY 1, 2
)
SELECT month_end, from_status, to_status, count(*) AS customers
FROM (
    SELECT month_end, lag(status, 1, 'New') OVER (PARTITION BY customer_id ORDER BY month_end) AS from_status,
           status AS to_status
    FROM idleness ASOF JOIN statuses ON idle <= most_days
)
GROUP BY ALL
