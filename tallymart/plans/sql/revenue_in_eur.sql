WITH lines AS (
    SELECT invoice_date, line_total, coalesce(upper(currency), 'EUR') AS currency FROM fact_sales
), rated AS (
    SELECT *, CASE WHEN currency = 'EUR' THEN 1 ELSE (
        SELECT arg_max(eur_rate, rate_date) FROM fx_rates
        WHERE fx_rates.currency = lines.currency AND rate_date <= invoice_date AND eur_rate IS NOT NULL
    ) END AS rate
    FROM lines
)
SELECT strftime(invoice_date, '%Y-%m') AS month, currency,
       count(*) AS line_count, count(*) - count(rate) AS lines_without_rate,
       sum(line_total) AS revenue, sum(round(line_total::DECIMAL(24, 2) * rate, 2)) AS revenue_eur
FROM rated
GROUP BY ALL
