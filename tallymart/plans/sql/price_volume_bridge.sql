WITH sold AS (
    SELECT product_id, category, year(invoice_date)::INT AS year, quarter(invoice_date)::INT AS quarter,
           sum(quantity) AS units, sum(line_total) AS amount
    FROM fact_sales JOIN dim_product USING (product_id)
    WHERE invoice_date IS NOT NULL AND quantity IS NOT NULL AND line_total IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT year, quarter, coalesce(now.category, old.category) AS category,
           sum(old.amount) AS prior_revenue, sum(now.amount) AS revenue,
           sum(if(now.units > 0 AND old.units > 0, (now.amount / now.units - old.amount / old.units) * now.units, 0))
               AS price,
           sum(if(now.units > 0 AND old.units > 0, (now.units - old.units) * (old.amount / old.units), 0)) AS volume,
           sum(if(now.units > 0 AND old.units > 0, 0, coalesce(now.amount, 0) - coalesce(old.amount, 0)))
               AS range_effect
    FROM sold AS now FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM sold) AS old USING (product_id, year, quarter)
    GROUP BY 1, 2, 3
)
SELECT year, quarter, category, prior_revenue, revenue,
       if(abs(price) <= 1e-6, 0, price) AS price_effect, if(abs(volume) <= 1e-6, 0, volume) AS volume_effect,
       range_effect
FROM compared
WHERE prior_revenue IS NOT NULL AND revenue IS NOT NULL
