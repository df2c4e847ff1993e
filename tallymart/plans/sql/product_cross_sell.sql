WITH held AS (SELECT DISTINCT invoice_id, product_id, product_name FROM fact_sales JOIN dim_product USING (product_id))
SELECT one.product_name AS product_a_name, other.product_name AS product_b_name, count(*) AS bought_together_count
FROM held AS one JOIN held AS other USING (invoice_id)
WHERE one.product_id < other.product_id
GROUP BY one.product_id, other.product_id, 1, 2
HAVING bought_together_count >= 5
ORDER BY bought_together_count DESC, one.product_id, other.product_id
LIMIT 20
