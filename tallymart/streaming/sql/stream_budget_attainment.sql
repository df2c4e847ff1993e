WITH sold AS (
    SELECT year(invoice_date)::INT AS year, month(invoice_date)::INT AS month, region,
           coalesce(sum(line_total), 0) AS actual
    FROM fact_sales JOIN dim_sales_rep USING (rep_id) WHERE invoice_date IS NOT NULL AND region IS NOT NULL GROUP BY ALL
)
SELECT year, month, region, actual, coalesce(sum(budget_amount), 0) AS budget,
       100 * actual / nullif(budget, 0) AS attainment_pct, budget > 0 AND actual >= budget AS reached
FROM sold LEFT JOIN fact_budget USING (year, month, region)
GROUP BY 1, 2, 3, 4
