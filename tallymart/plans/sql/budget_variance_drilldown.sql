WITH entries AS (
    SELECT year(invoice_date)::INT AS year, month(invoice_date)::INT AS month, category, region,
           line_total, true AS sold
    FROM fact_sales LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_sales_rep USING (rep_id)
    UNION ALL BY NAME
    SELECT year, month, category, region, budget_amount, false AS sold FROM fact_budget
)
SELECT year, month, category, region,
       coalesce(sum(budget_amount), 0) AS budget, coalesce(sum(line_total), 0) AS actual, actual - budget AS variance,
       round(variance * 100000 / nullif(budget * 100, 0)) / 10 AS variance_pct,
       CASE WHEN bool_and(sold) THEN 'actual_only' WHEN bool_or(sold) THEN 'both' ELSE 'budget_only' END AS coverage
FROM entries
GROUP BY 1, 2, 3, 4
