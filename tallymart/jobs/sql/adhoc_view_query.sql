SELECT year(day)::INT AS year, week(day)::INT AS week_iso, team AS rep_team, country_code,
       count(*) AS line_count, count(DISTINCT invoice_id) AS orders,
       sum(line_total) AS revenue, sum(line_total) FILTER (isodow(day) > 5) AS weekend_revenue
FROM fact_sales
LEFT JOIN range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS days(day)
    ON date_key = strftime(day, '%Y%m%d')::INT
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_sales_rep USING (rep_id)
GROUP BY ALL
