SELECT dim_product.* EXCLUDE (unit_cost, is_active), unit_cost, figures.*
FROM dim_product, LATERAL (
    SELECT sum(quantity)::BIGINT AS total_units_sold, sum(line_total) AS total_revenue,
           sum(line_total::DECIMAL(38, 2) - cost_total) AS total_profit,
           round(total_profit * 100000 / nullif(total_revenue * 100, 0)) / 10 AS margin_pct,
           count(DISTINCT invoice_id) AS order_count, count(DISTINCT customer_id) AS customer_count
    FROM fact_sales WHERE fact_sales.product_id = dim_product.product_id
) AS figures
