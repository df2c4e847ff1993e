SELECT CASE WHEN discount_pct = 0 THEN 'No Discount' WHEN discount_pct <= 10 THEN '1-10%'
            WHEN discount_pct <= 20 THEN '11-20%' ELSE '21%+' END AS discount_band,
       count(*) AS line_items, sum(line_total) AS revenue,
       sum(line_total::DECIMAL(38, 2) - cost_total) AS gross_profit,
       round(gross_profit * 100000 / nullif(revenue * 100, 0)) / 10 AS margin_pct,
       round(sum(unit_price::DECIMAL(38, 2) * quantity * discount_pct) * 0.01, 2) AS discount_amount_given
FROM fact_sales
GROUP BY 1
ORDER BY min(discount_pct) NULLS FIRST
