SELECT region, rep_name, sum(line_total) AS revenue, sum(line_total::DECIMAL(38, 2) - cost_total) AS gross_profit,
       count(DISTINCT customer_id) AS accounts, count(DISTINCT invoice_id) AS deals,
       (round(revenue * 100 / nullif(deals, 0)) / 100)::DECIMAL(38, 2) AS avg_deal_size,
       (rank() OVER (PARTITION BY region ORDER BY revenue DESC NULLS LAST))::INT AS rank_in_region
FROM fact_sales JOIN dim_sales_rep USING (rep_id)
GROUP BY 1, 2
ORDER BY region NULLS FIRST, rank_in_region, rep_name NULLS FIRST
