SELECT year, month, coalesce(sum(budget_amount), 0) AS budget, actual, actual - budget AS variance,
       round(variance * 100000 / nullif(budget * 100, 0)) / 10 AS variance_pct
FROM (
    SELECT year(invoice_date)::INT AS year, month(invoice_date)::INT AS month, sum(line_total) AS actual
    FROM fact_sales GROUP BY ALL
)
LEFT JOIN fact_budget USING (year, month)
GROUP BY year, month, actual
ORDER BY year NULLS FIRST, month
