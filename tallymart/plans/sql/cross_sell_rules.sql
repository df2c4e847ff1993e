WITH held AS (
    SELECT invoice_id, product_id, count(*) OVER (PARTITION BY product_id) AS own,
           count(DISTINCT invoice_id) OVER () AS invoices
    FROM fact_sales WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
)
SELECT one.product_id AS antecedent_id, other.product_id AS consequent_id, count(*) AS together,
       together / one.invoices AS support, together / one.own AS confidence,
       confidence / (other.own / one.invoices) AS lift
FROM held AS one JOIN held AS other USING (invoice_id)
WHERE one.product_id != other.product_id
GROUP BY 1, 2, one.own, other.own, one.invoices
HAVING together >= 5
