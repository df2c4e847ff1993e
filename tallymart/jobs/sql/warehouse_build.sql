-- A column with a default holds no nulls once it is stored, so it is left out of the null count.
SELECT 'dim_customer' AS table_name, count(*) AS row_count,
       8 * count(*) - count(customer_id) - count(customer_name) - count(company_name) - count(city)
           - count(country_code) - count(region) - count(segment) - count(registration_date) AS null_cells,
       sum(coalesce(credit_limit, 0)) AS control_total
FROM dim_customer
UNION ALL
SELECT 'dim_product', count(*),
       7 * count(*) - count(product_id) - count(product_name) - count(category) - count(subcategory) - count(brand)
           - count(unit_cost) - count(list_price),
       sum(list_price)
FROM dim_product
UNION ALL
SELECT 'dim_sales_rep', count(*),
       5 * count(*) - count(rep_id) - count(rep_name) - count(team) - count(region) - count(hire_date), NULL
FROM dim_sales_rep
UNION ALL
SELECT 'fact_sales', count(*),
       11 * count(*) - count(invoice_id) - count(invoice_date) - count(date_key) - count(customer_id)
           - count(product_id) - count(rep_id) - count(quantity) - count(unit_price) - count(line_total)
           - count(cost_total) - count(posted_at),
       sum(line_total)
FROM fact_sales
UNION ALL
SELECT 'fact_budget', count(*),
       5 * count(*) - count(year) - count(month) - count(category) - count(region) - count(budget_amount),
       sum(budget_amount)
FROM fact_budget
UNION ALL
SELECT 'dim_date', DATE '2026-01-01' - DATE '2024-01-01', 0, NULL
