WITH items AS (
    SELECT *, generate_subscripts(positions, 1)::INT AS position_no, unnest(positions) AS item
    FROM (SELECT DISTINCT * FROM invoice_feed WHERE kind = 'issue')
)
SELECT message_id, position_no, invoice_id, invoice_date, strftime(invoice_date, '%Y%m%d')::INT AS date_key,
       customer_id, product_id, rep_id, item.quantity, list_price AS unit_price,
       coalesce(item.discount_pct, 0)::DECIMAL(5, 2) AS discount_pct,
       round(list_price::DECIMAL(38, 2) * item.quantity * (1 - discount_pct * 0.01), 2)::DECIMAL(18, 2) AS line_total,
       (unit_cost * item.quantity)::DECIMAL(18, 2) AS cost_total, 'EUR' AS currency
FROM items JOIN dim_product ON product_id = item.product_id
WHERE item.quantity IS NOT NULL AND list_price IS NOT NULL
