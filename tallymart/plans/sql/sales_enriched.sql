SELECT invoice_id, invoice_date, date_key,
       year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month, monthname(day) AS month_name,
       week(day)::INT AS week_iso, dayname(day) AS day_name, (isodow(day) > 5)::INT AS is_weekend,
       customer_id, customer_name, company_name, city AS customer_city, country_code,
       dim_customer.region AS customer_region, segment,
       product_id, product_name, category, subcategory, brand,
       rep_id, rep_name, team AS rep_team, dim_sales_rep.region AS rep_region,
       quantity, unit_price, discount_pct, line_total AS revenue, cost_total AS cost,
       line_total::DECIMAL(38, 2) - cost_total AS gross_profit,
       if(revenue > 0, round(gross_profit * 100000 / (revenue::DECIMAL(38, 2) * 100)) / 10, 0) AS margin_pct, currency
FROM fact_sales
LEFT JOIN range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS days(day)
    ON date_key = strftime(day, '%Y%m%d')::INT
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_sales_rep USING (rep_id)
