SELECT invoice_id, count(DISTINCT invoice_date) AS dates, count(DISTINCT customer_id) AS customers,
       count(DISTINCT rep_id) AS reps, count(DISTINCT currency) AS currencies,
       count(*) AS line_count, sum(line_total) AS revenue
FROM fact_sales
WHERE invoice_id IS NOT NULL
GROUP BY invoice_id
HAVING greatest(dates, customers, reps, currencies) > 1
