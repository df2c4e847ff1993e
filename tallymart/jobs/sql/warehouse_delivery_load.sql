WITH tokens AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM (FROM csv_lines UNION ALL FROM master_csv_lines) WHERE line_no != 1
), records AS (
    SELECT *, [nullif(if(token[1] = '"', replace(token[2:-2], '""', '"'), token), '') FOR token IN raw] AS field,
           [x IS NULL OR x SIMILAR TO '-?[0-9]+' AND try_cast(x AS INT) IS NOT NULL FOR x IN field] AS is_int,
           [x IS NULL OR x SIMILAR TO '-?0*[0-9]{1,16}(\.[0-9]{1,2})?' FOR x IN field] AS is_amount,
           [x IS NULL OR x SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND year(try_cast(x AS DATE)) > 0
            FOR x IN field] AS is_day
    FROM tokens WHERE array_to_string(raw, ',') = line
), incoming AS (
    SELECT dataset, field[1] AS id,
           CASE dataset WHEN 'customer' THEN coalesce(field[9], '0') WHEN 'product' THEN field[7] END AS amount
    FROM records
    WHERE id IS NOT NULL AND CASE dataset
        WHEN 'customer' THEN len(raw) = 9 AND field[2] IS NOT NULL AND is_day[8] AND is_amount[9]
            AND coalesce(field[5] IN ('DE', 'AT', 'CH'), true)
            AND coalesce(field[7] IN ('Enterprise', 'Mittelstand', 'Kleinunternehmen', 'Privatkunde'), true)
        WHEN 'product' THEN len(raw) = 8 AND field[2] IS NOT NULL AND is_amount[6] AND is_amount[7] AND is_int[8]
        WHEN 'rep' THEN len(raw) = 5 AND is_day[5]
    END
    QUALIFY row_number() OVER (PARTITION BY dataset, id ORDER BY file_name, line_no) = 1
), existing AS (
    SELECT 'customer' AS dataset, customer_id AS id, credit_limit AS amount FROM dim_customer
    UNION ALL SELECT 'product', product_id, list_price FROM dim_product
    UNION ALL SELECT 'rep', rep_id, NULL FROM dim_sales_rep
), dimensions AS (
    SELECT dataset, id, if(incoming.id IS NULL, existing.amount, incoming.amount::DECIMAL(18, 2)) AS amount,
           CASE WHEN existing.id IS NULL THEN 'inserted' WHEN incoming.id IS NOT NULL THEN 'replaced' END AS outcome
    FROM existing FULL JOIN incoming USING (dataset, id)
), merged AS (
    SELECT dataset, amount, outcome FROM dimensions
    UNION ALL SELECT 'budget', budget_amount, NULL FROM fact_budget
    UNION ALL SELECT 'sales', line_total, NULL FROM fact_sales
    UNION ALL
    SELECT dataset, try_cast(field[5] AS DECIMAL(18, 2)), 'inserted' FROM records
    WHERE dataset = 'budget' AND len(raw) = 6 AND is_int[1] AND is_int[2] AND is_amount[5]
    UNION ALL
    SELECT dataset, try_cast(field[10] AS DECIMAL(18, 2)), 'inserted' FROM records
    WHERE dataset = 'sales' AND len(raw) = 12 AND is_day[2] AND is_int[3] AND is_int[7]
      AND is_amount[8] AND is_amount[10] AND is_amount[11]
      AND coalesce(field[9], '0') SIMILAR TO '-?0*[0-9]{1,3}(\.[0-9]{1,2})?'
      AND (field[4] IS NULL OR field[4] IN (SELECT id FROM dimensions WHERE dataset = 'customer'))
      AND (field[5] IS NULL OR field[5] IN (SELECT id FROM dimensions WHERE dataset = 'product'))
      AND (field[6] IS NULL OR field[6] IN (SELECT id FROM dimensions WHERE dataset = 'rep'))
      AND (field[3] IS NULL OR try_cast(field[3] AS INT) IN (
          SELECT strftime(range, '%Y%m%d')::INT FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY)))
), tables(dataset, table_name) AS (
    VALUES ('customer', 'dim_customer'), ('product', 'dim_product'), ('rep', 'dim_sales_rep'),
           ('budget', 'fact_budget'), ('sales', 'fact_sales')
), deliveries AS (
    SELECT dataset, table_name, count(line) AS delivered FROM tables LEFT JOIN tokens USING (dataset) GROUP BY ALL
)
SELECT table_name, delivered, count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'replaced') AS replaced, delivered - count(outcome) AS rejected,
       count(merged.dataset) AS row_count, sum(amount) AS control_total
FROM deliveries LEFT JOIN merged USING (dataset)
GROUP BY table_name, delivered
