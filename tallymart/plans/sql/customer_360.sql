SELECT customer_id, customer_name, company_name, city, country_code, segment, registration_date, figures.*
FROM dim_customer, LATERAL (
    SELECT count(DISTINCT invoice_id) AS total_orders, sum(line_total) AS total_revenue,
           sum(line_total::DECIMAL(38, 2) - cost_total) AS total_profit,
           (round(total_revenue * 100 / count(line_total)) / 100)::DECIMAL(38, 2) AS avg_line_value,
           min(invoice_date) AS first_order_date, max(invoice_date) AS last_order_date,
           (last_order_date - first_order_date)::INT AS customer_tenure_days,
           count(DISTINCT product_id) AS distinct_products
    FROM fact_sales WHERE fact_sales.customer_id = dim_customer.customer_id
) AS figures
