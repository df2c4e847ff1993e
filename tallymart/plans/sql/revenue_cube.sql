SELECT grouping(category) = 1 AS all_categories, grouping(country_code) = 1 AS all_countries, category, country_code,
       sum(line_total) AS revenue, count(DISTINCT invoice_id) AS orders, count(DISTINCT customer_id) AS customers
FROM fact_sales LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_customer USING (customer_id)
GROUP BY CUBE (category, country_code)
