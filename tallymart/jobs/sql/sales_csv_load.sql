WITH tokens AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM csv_lines WHERE dataset = 'sales' AND line_no != 1
), records AS (
    SELECT *, [nullif(if(token[1] = '"', replace(token[2:-2], '""', '"'), token), '') FOR token IN raw] AS field
    FROM tokens WHERE array_to_string(raw, ',') = line AND len(raw) = 12
)
SELECT file_name, line_no, field[1] AS invoice_id, try_cast(field[2] AS DATE) AS invoice_date,
       try_cast(field[3] AS INT) AS date_key, field[4] AS customer_id, field[5] AS product_id, field[6] AS rep_id,
       try_cast(field[7] AS INT) AS quantity, try_cast(field[8] AS DECIMAL(18, 2)) AS unit_price,
       try_cast(coalesce(field[9], '0') AS DECIMAL(5, 2)) AS discount_pct,
       try_cast(field[10] AS DECIMAL(18, 2)) AS line_total, try_cast(field[11] AS DECIMAL(18, 2)) AS cost_total,
       coalesce(field[12], 'EUR') AS currency
FROM records
WHERE (field[2] IS NULL OR field[2] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND year(invoice_date) > 0)
  AND (field[3] IS NULL OR field[3] SIMILAR TO '-?[0-9]+' AND date_key IS NOT NULL)
  AND (field[7] IS NULL OR field[7] SIMILAR TO '-?[0-9]+' AND quantity IS NOT NULL)
  AND coalesce(field[8], '0') SIMILAR TO '-?0*[0-9]{1,16}(\.[0-9]{1,2})?'
  AND coalesce(field[9], '0') SIMILAR TO '-?0*[0-9]{1,3}(\.[0-9]{1,2})?'
  AND coalesce(field[10], '0') SIMILAR TO '-?0*[0-9]{1,16}(\.[0-9]{1,2})?'
  AND coalesce(field[11], '0') SIMILAR TO '-?0*[0-9]{1,16}(\.[0-9]{1,2})?'
