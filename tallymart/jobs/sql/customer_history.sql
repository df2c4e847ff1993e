WITH events AS (
    SELECT *, false AS is_deleted FROM dim_customer
    UNION ALL BY NAME
    SELECT * FROM customer_updates WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT *, if(is_deleted, NULL, [segment, country_code, city]) AS state FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, (count(state) OVER in_time)::INT AS version_no, segment, country_code, city,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_deleted
