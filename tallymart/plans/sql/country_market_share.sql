SELECT country_code, MAP {'DE': 'Deutschland', 'AT': 'Österreich', 'CH': 'Schweiz'}[country_code] AS country_name,
       sum(line_total) AS revenue, sum(line_total::DECIMAL(38, 2) - cost_total) AS gross_profit,
       round(gross_profit * 100000 / nullif(revenue * 100, 0)) / 10 AS margin_pct,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_id) AS orders,
       (round(revenue * 100 / nullif(orders, 0)) / 100)::DECIMAL(38, 2) AS avg_order_value,
       round(revenue * 100000 / nullif(sum(sum(line_total)) OVER () * 100, 0)) / 10 AS market_share_pct
FROM fact_sales JOIN dim_customer USING (customer_id)
GROUP BY country_code
ORDER BY revenue DESC NULLS LAST, country_code NULLS FIRST
