WITH tokens AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM csv_lines WHERE dataset = 'budget'
), fields AS (
    SELECT *, [nullif(if(token[1] = '"', replace(token[2:-2], '""', '"'), token), '') FOR token IN raw] AS field
    FROM tokens
), checked AS (
    SELECT *, try_cast(field[5] AS DECIMAL(18, 2)) AS amount,
           line_no != 1 AND array_to_string(raw, ',') = line AND len(raw) = 6
           AND (field[1] IS NULL OR field[1] SIMILAR TO '-?[0-9]+' AND try_cast(field[1] AS INT) IS NOT NULL)
           AND (field[2] IS NULL OR field[2] SIMILAR TO '-?[0-9]+' AND try_cast(field[2] AS INT) IS NOT NULL)
           AND (field[5] IS NULL OR field[5] SIMILAR TO '-?0*[0-9]{1,16}(\.[0-9]{1,2})?') AS good
    FROM fields
)
SELECT file_name, count(*) FILTER (line_no != 1) AS records, count(*) FILTER (good) AS loaded,
       records - loaded AS rejected, coalesce(sum(amount) FILTER (good), 0) AS budget_total,
       coalesce(sum(amount) FILTER (good AND coalesce(field[6], 'EUR') = 'EUR'), 0) AS eur_total
FROM checked
GROUP BY file_name
