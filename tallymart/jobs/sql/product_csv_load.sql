WITH tokens AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM csv_lines WHERE dataset = 'product' AND line_no != 1
), records AS (
    SELECT *, [nullif(if(token[1] = '"', replace(token[2:-2], '""', '"'), token), '') FOR token IN raw] AS field
    FROM tokens WHERE array_to_string(raw, ',') = line AND len(raw) = 8
)
SELECT field[1] AS product_id, field[2] AS product_name, field[3] AS category, field[4] AS subcategory,
       field[5] AS brand, try_cast(field[6] AS DECIMAL(18, 2)) AS unit_cost,
       try_cast(field[7] AS DECIMAL(18, 2)) AS list_price, try_cast(coalesce(field[8], '1') AS INT) AS is_active,
       file_name, line_no
FROM records
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
  AND coalesce(field[6], '0') SIMILAR TO '-?0*[0-9]{1,16}(\.[0-9]{1,2})?'
  AND coalesce(field[7], '0') SIMILAR TO '-?0*[0-9]{1,16}(\.[0-9]{1,2})?'
  AND coalesce(field[8], '1') SIMILAR TO '-?[0-9]+' AND is_active IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_name, line_no) = 1
