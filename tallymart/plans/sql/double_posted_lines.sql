WITH marked AS (
    SELECT *, posted_at > min(posted_at) OVER (
        PARTITION BY invoice_id, invoice_date, date_key, customer_id, product_id, rep_id, quantity, unit_price,
                     discount_pct, line_total, cost_total, currency
    ) AS reposted
    FROM fact_sales WHERE invoice_id IS NOT NULL
)
SELECT invoice_id, count(*) AS line_count, count(*) FILTER (reposted) AS reposted_lines,
       coalesce(sum(line_total) FILTER (reposted), 0) AS reposted_revenue,
       max(posted_at) FILTER (reposted) AS last_reposted_at
FROM marked
GROUP BY invoice_id
HAVING reposted_lines > 0
