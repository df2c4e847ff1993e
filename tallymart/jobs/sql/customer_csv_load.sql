WITH tokens AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM master_csv_lines WHERE dataset = 'customer' AND line_no != 1
), records AS (
    SELECT *, [nullif(if(token[1] = '"', replace(token[2:-2], '""', '"'), token), '') FOR token IN raw] AS field
    FROM tokens WHERE array_to_string(raw, ',') = line AND len(raw) = 9
)
SELECT field[1] AS customer_id, field[2] AS customer_name, field[3] AS company_name, field[4] AS city,
       field[5] AS country_code, field[6] AS region, field[7] AS segment,
       try_cast(field[8] AS DATE) AS registration_date,
       try_cast(coalesce(field[9], '0') AS DECIMAL(18, 2)) AS credit_limit, file_name, line_no
FROM records
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
  AND coalesce(country_code IN ('DE', 'AT', 'CH'), true)
  AND coalesce(segment IN ('Enterprise', 'Mittelstand', 'Kleinunternehmen', 'Privatkunde'), true)
  AND (field[8] IS NULL OR field[8] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND year(registration_date) > 0)
  AND coalesce(field[9], '0') SIMILAR TO '-?0*[0-9]{1,16}(\.[0-9]{1,2})?'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name, line_no) = 1
