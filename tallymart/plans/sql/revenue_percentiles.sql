SELECT month, count(*) AS orders,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.99) AS p99
FROM (
    SELECT strftime(invoice_date, '%Y-%m') AS month, invoice_id, sum(line_total)::DOUBLE AS value
    FROM fact_sales
    WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL AND line_total IS NOT NULL
    GROUP BY ALL
)
GROUP BY month
