WITH days AS (SELECT day FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS days(day))
SELECT year(day)::INT AS fiscal_year, quarter(day)::INT AS fiscal_quarter,
       count(DISTINCT invoice_id) AS orders,
       coalesce(sum(line_total), 0) AS revenue,
       coalesce(sum(line_total::DECIMAL(38, 2) - cost_total), 0) AS gross_profit,
       sum(coalesce(sum(line_total), 0)) OVER (PARTITION BY fiscal_year ORDER BY fiscal_quarter) AS ytd_revenue
FROM days LEFT JOIN fact_sales ON date_key = strftime(day, '%Y%m%d')::INT
GROUP BY 1, 2
