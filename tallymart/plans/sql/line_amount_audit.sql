SELECT invoice_id, product_id, quantity, unit_price, discount_pct, line_total,
       round(unit_price::DECIMAL(38, 2) * quantity * (1 - coalesce(discount_pct, 0) * 0.01), 2) AS expected_total,
       line_total - expected_total AS difference
FROM fact_sales
WHERE expected_total IS NOT NULL AND difference IS DISTINCT FROM 0
