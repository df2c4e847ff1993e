SELECT *, sum(posted_revenue) OVER (PARTITION BY month ORDER BY months_late) AS restated_revenue,
       sum(posted_revenue) OVER (PARTITION BY month) AS final_revenue,
       100 * restated_revenue / nullif(final_revenue, 0) AS known_pct
FROM (
    SELECT strftime(invoice_date, '%Y-%m') AS month,
           greatest(date_diff('month', invoice_date, posted_at::DATE), 0)::INT AS months_late,
           count(*) AS line_count, coalesce(sum(line_total), 0) AS posted_revenue
    FROM fact_sales WHERE invoice_date IS NOT NULL GROUP BY ALL
)
