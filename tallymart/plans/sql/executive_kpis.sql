WITH totals AS (
    SELECT sum(line_total) AS revenue, sum(line_total::DECIMAL(38, 2) - cost_total) AS profit,
           count(DISTINCT invoice_id) AS orders, count(DISTINCT customer_id) AS customers,
           count(DISTINCT product_id) AS products
    FROM fact_sales
)
SELECT figures.* FROM totals, LATERAL (VALUES
    ('Total Revenue', revenue::DOUBLE, 'EUR'),
    ('Gross Profit', profit, 'EUR'),
    ('Gross Margin %', round(profit * 100000 / nullif(revenue * 100, 0)) / 10, '%'),
    ('Total Orders', orders, 'count'),
    ('Active Customers', customers, 'count'),
    ('Avg Order Value', round(revenue * 100 / nullif(orders, 0)) / 100, 'EUR'),
    ('Products Sold', products, 'count')
) AS figures(kpi, value, unit)
