WITH graded AS (
    SELECT customer_id, DATE '2025-06-30' - max(invoice_date) AS recency,
           count(DISTINCT invoice_id) AS frequency, sum(line_total) AS monetary,
           ntile(5) OVER (ORDER BY recency DESC NULLS LAST, customer_id) AS r,
           ntile(5) OVER (ORDER BY frequency, customer_id) AS f,
           ntile(5) OVER (ORDER BY monetary NULLS FIRST, customer_id) AS m
    FROM fact_sales SEMI JOIN dim_customer USING (customer_id)
    GROUP BY customer_id
)
SELECT customer_id, customer_name, segment, recency::INT AS recency_days, frequency, monetary,
       concat(r, f, m) AS rfm_score,
       CASE WHEN least(r, f, m) >= 4 THEN 'Champions' WHEN least(r, f) >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 THEN 'New Customers' WHEN f >= 3 THEN 'At Risk' WHEN r <= 2 THEN 'Lost'
            ELSE 'Needs Attention' END AS rfm_segment
FROM graded JOIN dim_customer USING (customer_id)
ORDER BY monetary DESC NULLS LAST, customer_id
LIMIT 50
