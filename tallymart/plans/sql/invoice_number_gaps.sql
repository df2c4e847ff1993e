SELECT series, number + 1 AS first_missing, lead(number) OVER (PARTITION BY series ORDER BY number) - 1 AS last_missing,
       last_missing - number AS missing_count
FROM (
    SELECT DISTINCT split_part(invoice_id, '-', 1) AS series, split_part(invoice_id, '-', 2)::BIGINT AS number
    FROM fact_sales WHERE regexp_full_match(invoice_id, '[A-Za-z0-9]+-[0-9]{1,18}')
)
QUALIFY missing_count > 0
