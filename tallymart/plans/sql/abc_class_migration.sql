WITH sold AS (
    SELECT product_id, date_trunc('quarter', invoice_date) AS period, coalesce(sum(line_total), 0) AS amount
    FROM fact_sales SEMI JOIN dim_product USING (product_id) WHERE invoice_date IS NOT NULL GROUP BY ALL
), classes AS (
    SELECT *, sum(amount) OVER (PARTITION BY period ORDER BY amount DESC) * 10000
                  / nullif(sum(amount) OVER (PARTITION BY period) * 100, 0) AS share,
           if(share <= 80, 'A', if(share <= 95, 'B', 'C')) AS class
    FROM sold
)
SELECT year(period)::INT AS year, quarter(period)::INT AS quarter,
       coalesce(earlier, 'none') AS from_class, coalesce(class, 'none') AS to_class,
       count(*) AS products, coalesce(sum(amount), 0) AS revenue
FROM classes
FULL JOIN (SELECT product_id, period + INTERVAL 3 MONTH AS period, class AS earlier FROM classes)
    USING (product_id, period)
WHERE period > (SELECT min(period) FROM sold) AND period <= (SELECT max(period) FROM sold)
GROUP BY ALL
