SELECT country_code, segment, count(DISTINCT customer_id) AS customer_count, sum(line_total) AS revenue,
       (round(revenue * 100 / count(line_total)) / 100)::DECIMAL(38, 2) AS avg_line_value,
       round(revenue * 100000 / nullif(sum(sum(line_total)) OVER country * 100, 0)) / 10 AS segment_share_pct
FROM fact_sales JOIN dim_customer USING (customer_id)
GROUP BY 1, 2
WINDOW country AS (PARTITION BY country_code)
ORDER BY country_code NULLS FIRST, revenue DESC NULLS LAST, segment NULLS FIRST
