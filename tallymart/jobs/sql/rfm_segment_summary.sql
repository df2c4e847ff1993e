WITH graded AS (
    SELECT segment, sum(line_total) AS monetary,
           ntile(5) OVER (ORDER BY max(invoice_date) NULLS LAST, customer_id) AS r,
           ntile(5) OVER (ORDER BY count(DISTINCT invoice_id), customer_id) AS f,
           ntile(5) OVER (ORDER BY monetary NULLS FIRST, customer_id) AS m
    FROM fact_sales JOIN dim_customer USING (customer_id)
    GROUP BY customer_id, segment
)
SELECT CASE WHEN least(r, f, m) >= 4 THEN 'Champions' WHEN least(r, f) >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 THEN 'New Customers' WHEN f >= 3 THEN 'At Risk' WHEN r <= 2 THEN 'Lost'
            ELSE 'Needs Attention' END AS rfm_segment,
       segment, count(*) AS customers, sum(monetary) AS revenue
FROM graded
GROUP BY ALL
