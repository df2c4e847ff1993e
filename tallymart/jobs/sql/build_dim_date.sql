WITH days AS (
    SELECT unnest(generate_series(
        make_date(least(year(min(invoice_date)), 2024), 1, 1),
        make_date(greatest(year(max(invoice_date)), 2025), 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS day
    FROM fact_sales
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS full_date,
       year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month, monthname(day) AS month_name,
       week(day)::INT AS week_iso, (isodow(day) - 1)::INT AS day_of_week, dayname(day) AS day_name,
       (isodow(day) > 5)::INT AS is_weekend, year AS fiscal_year, quarter AS fiscal_quarter
FROM days
