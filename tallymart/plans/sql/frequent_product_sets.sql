WITH RECURSIVE held AS (
    SELECT DISTINCT invoice_id, product_id FROM fact_sales WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL
), sets(invoice_id, members, invoices) AS (
    SELECT invoice_id, [product_id], 0::BIGINT FROM held
    UNION ALL
    SELECT invoice_id, list_append(members, product_id), count(*) OVER (PARTITION BY members, product_id) AS holding
    FROM sets JOIN held USING (invoice_id)
    WHERE product_id > members[-1] AND len(members) < 4
    QUALIFY holding >= 5
)
SELECT DISTINCT len(members)::INT AS set_size, members[1] AS product_1, members[2] AS product_2,
       members[3] AS product_3, members[4] AS product_4, invoices
FROM sets
WHERE len(members) > 1
