WITH fitted AS (
    SELECT category, segment, count(*) AS line_count, min(quantity) < max(quantity) AS varies,
           regr_intercept(ln(quantity), discount_pct) AS at_zero, regr_slope(ln(quantity), discount_pct) AS per_point,
           regr_r2(ln(quantity), discount_pct) AS explained
    FROM fact_sales JOIN dim_product USING (product_id) JOIN dim_customer USING (customer_id)
    WHERE quantity > 0 AND discount_pct IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT discount_pct) > 1
)
SELECT category, segment, line_count, if(abs(at_zero) <= 1e-12, 0, at_zero) AS intercept,
       if(abs(per_point) <= 1e-12 OR NOT varies, 0, per_point) AS slope,
       CASE WHEN varies THEN if(explained <= 1e-12, 0, explained) END AS r_squared
FROM fitted
