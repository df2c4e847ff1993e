WITH tokens AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM master_csv_lines WHERE dataset = 'rep' AND line_no != 1
), records AS (
    SELECT *, [nullif(if(token[1] = '"', replace(token[2:-2], '""', '"'), token), '') FOR token IN raw] AS field
    FROM tokens WHERE array_to_string(raw, ',') = line AND len(raw) = 5
)
SELECT field[1] AS rep_id, field[2] AS rep_name, field[3] AS team, field[4] AS region,
       try_cast(field[5] AS DATE) AS hire_date, file_name, line_no
FROM records
WHERE rep_id IS NOT NULL
  AND (field[5] IS NULL OR field[5] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND year(hire_date) > 0)
QUALIFY row_number() OVER (PARTITION BY rep_id ORDER BY file_name, line_no) = 1
