SELECT customer_id, 'country_code' AS column_name, country_code AS bad_value
FROM dim_customer WHERE country_code NOT IN ('DE', 'AT', 'CH')
UNION ALL
SELECT customer_id, 'segment', segment
FROM dim_customer WHERE segment NOT IN ('Enterprise', 'Mittelstand', 'Kleinunternehmen', 'Privatkunde')
