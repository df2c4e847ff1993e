WITH statuses(status, most_days) AS (VALUES
    ('Active (0-30 days)', 30), ('Warm (31-90 days)', 90), ('Cooling (91-180 days)', 180),
    ('At Risk (181-365 days)', 365), ('Churned (365+ days)', 2147483647)
), buyers AS (
    SELECT coalesce(DATE '2025-06-30' - max(invoice_date), 2147483647) AS idle, sum(line_total) AS spend
    FROM fact_sales GROUP BY customer_id
)
SELECT status, count(*) AS customer_count,
       (round(sum(spend) * 100 / count(spend)) / 100)::DECIMAL(38, 2) AS avg_revenue,
       sum(spend) AS total_revenue_at_risk
FROM buyers ASOF JOIN statuses ON idle <= most_days
GROUP BY status, most_days
ORDER BY most_days
