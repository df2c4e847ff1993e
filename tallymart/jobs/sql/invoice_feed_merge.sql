WITH deciding AS (
    SELECT * FROM invoice_feed WHERE invoice_id IS NOT NULL AND kind IN ('issue', 'correct', 'cancel')
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY sent_at DESC, message_id DESC) = 1
), merged AS (
    SELECT invoice_date, invoice_id, line_total, cost_total FROM fact_sales ANTI JOIN deciding USING (invoice_id)
    UNION ALL
    SELECT invoice_date, invoice_id,
           round(list_price::DECIMAL(38, 2) * item.quantity * (1 - coalesce(item.discount_pct, 0) * 0.01), 2),
           unit_cost * item.quantity
    FROM (SELECT *, unnest(positions) AS item FROM deciding WHERE kind != 'cancel')
    JOIN dim_product ON product_id = item.product_id
    WHERE item.quantity IS NOT NULL AND list_price IS NOT NULL
)
SELECT invoice_date, count(*) AS line_count, count(DISTINCT invoice_id) AS invoices,
       sum(line_total) AS revenue, sum(cost_total) AS cost
FROM merged
GROUP BY ALL
