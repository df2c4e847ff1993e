SELECT country_code, city, sum(line_total) AS revenue, count(DISTINCT customer_id) AS customers,
       (row_number() OVER (PARTITION BY country_code ORDER BY revenue DESC NULLS LAST, city NULLS FIRST))::INT
           AS city_rank
FROM fact_sales JOIN dim_customer USING (customer_id)
GROUP BY 1, 2
QUALIFY city_rank <= 5
ORDER BY country_code NULLS FIRST, city_rank
