SELECT * EXCLUDE (update_id, changed_at, is_deleted)
FROM (SELECT * FROM dim_customer UNION ALL BY NAME SELECT * FROM customer_updates WHERE customer_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
    AND is_deleted IS NOT TRUE
