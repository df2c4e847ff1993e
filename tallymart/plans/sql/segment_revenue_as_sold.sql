WITH lines AS (
    SELECT *, (
        SELECT arg_max({'segment': updates.segment}, (changed_at, update_id)) FROM customer_updates AS updates
        WHERE updates.customer_id = fact_sales.customer_id AND NOT is_deleted AND changed_at::DATE <= invoice_date
    ) AS latest
    FROM fact_sales WHERE invoice_date IS NOT NULL
)
SELECT strftime(invoice_date, '%Y-%m') AS month, if(latest IS NULL, dim_customer.segment, latest.segment) AS segment,
       count(*) AS line_count, count(DISTINCT customer_id) AS customers, sum(line_total) AS revenue
FROM lines LEFT JOIN dim_customer USING (customer_id)
GROUP BY 1, 2
