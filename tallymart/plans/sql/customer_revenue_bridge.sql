WITH active AS (
    SELECT customer_id, date_trunc('month', invoice_date) AS period, coalesce(sum(line_total), 0) AS spend
    FROM fact_sales WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS period FROM active
), moves AS (
    SELECT *, period = min(period) OVER (PARTITION BY customer_id) AS is_first
    FROM active
    FULL JOIN (SELECT customer_id, period + INTERVAL 1 MONTH AS period, spend AS earlier FROM active)
        USING (customer_id, period)
)
SELECT strftime(period, '%Y-%m') AS month,
       coalesce(sum(earlier), 0) AS opening,
       coalesce(sum(spend) FILTER (is_first), 0) AS new_revenue,
       coalesce(sum(spend) FILTER (NOT is_first AND earlier IS NULL), 0) AS returned_revenue,
       coalesce(sum(spend - earlier) FILTER (spend > earlier), 0) AS expansion,
       coalesce(sum(spend - earlier) FILTER (spend < earlier), 0) AS contraction,
       coalesce(sum(-earlier) FILTER (spend IS NULL), 0) AS lost_revenue,
       coalesce(sum(spend), 0) AS closing
FROM months LEFT JOIN moves USING (period)
GROUP BY ALL
