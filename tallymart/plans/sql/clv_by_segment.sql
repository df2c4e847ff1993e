SELECT segment, count(*) AS customer_count,
       (round(sum(cents) / count(cents)) / 100)::DECIMAL(38, 2) AS avg_clv,
       round(sum(orders) * 10 / count(*)) / 10 AS avg_orders,
       (round(round(avg(cents / lines), 7)) / 100)::DECIMAL(38, 2) AS avg_order_value,
       (round(sum(profit) * 100 / count(profit)) / 100)::DECIMAL(38, 2) AS avg_profit_per_customer,
       round(sum(lifespan) / count(lifespan)) AS avg_lifespan_days
FROM dim_customer JOIN (
    SELECT customer_id, sum(line_total) * 100 AS cents, count(line_total) AS lines,
           count(DISTINCT invoice_id) AS orders, sum(line_total::DECIMAL(38, 2) - cost_total) AS profit,
           max(invoice_date) - min(invoice_date) AS lifespan
    FROM fact_sales GROUP BY ALL
) USING (customer_id)
GROUP BY ALL
ORDER BY avg_clv DESC, segment NULLS FIRST
