WITH scored AS (
    SELECT invoice_date AS day, sum(line_total) AS revenue,
           avg(sum(line_total) * 100) OVER () AS mean_cents,
           round((revenue * 100 - mean_cents) / nullif(stddev_pop(sum(line_total) * 100) OVER (), 0), 12) AS z
    FROM fact_sales
    WHERE line_total IS NOT NULL
    GROUP BY 1
)
SELECT day, revenue, (round(mean_cents) / 100)::DECIMAL(38, 2) AS avg_daily, round(z, 2) AS z_score,
       if(abs(z) > 2, 'ANOMALY', 'WARNING') AS status
FROM scored
WHERE abs(z) > 1.5
ORDER BY abs(z) DESC, day NULLS FIRST
LIMIT 20
