WITH RECURSIVE held AS (
    SELECT invoice_id, product_id, count(*) OVER (PARTITION BY product_id) AS own
    FROM fact_sales WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
), linked AS (
    SELECT one.product_id, other.product_id AS neighbour
    FROM held AS one JOIN held AS other USING (invoice_id)
    WHERE one.product_id != other.product_id
    GROUP BY 1, 2
    HAVING count(*) >= 5 AND count(*) * 20 >= max(greatest(one.own, other.own))
), reached(product_id, origin) AS (
    SELECT product_id, product_id FROM linked
    UNION
    SELECT neighbour, origin FROM reached JOIN linked USING (product_id) WHERE origin < neighbour
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, links
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS links FROM linked GROUP BY ALL) USING (product_id)
