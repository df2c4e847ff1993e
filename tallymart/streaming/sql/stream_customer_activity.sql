WITH statuses(status, most_days) AS (VALUES
    ('Active (0-30 days)', 30), ('Warm (31-90 days)', 90), ('Cooling (91-180 days)', 180),
    ('At Risk (181-365 days)', 365), ('Churned (365+ days)', 2147483647)
), buyers AS (
    SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
           count(DISTINCT invoice_id) AS total_orders, sum(line_total) AS total_spent
    FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT buyers.*, status
FROM buyers ASOF JOIN statuses ON coalesce(DATE '2025-06-30' - last_purchase, 2147483647) <= most_days
