WITH days AS (
    SELECT customer_id, invoice_date AS day, coalesce(sum(line_total), 0) AS bought
    FROM fact_sales WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL
), checked AS (
    SELECT customer_id, day,
           (SELECT sum(bought) FROM days AS earlier
            WHERE earlier.customer_id = days.customer_id AND days.day - earlier.day BETWEEN 0 AND 29)
           - coalesce(
               (SELECT coalesce(credit_limit, 0) FROM customer_updates AS u
                WHERE u.customer_id = days.customer_id AND NOT is_deleted AND changed_at::DATE <= day
                ORDER BY changed_at DESC, update_id DESC LIMIT 1),
               (SELECT coalesce(credit_limit, 0) FROM dim_customer AS c WHERE c.customer_id = days.customer_id)
           ) AS excess
    FROM days
)
SELECT customer_id, count(*) AS checked_days, count(*) FILTER (excess > 0) AS breach_days,
       min(day) FILTER (excess > 0) AS first_breach, max(day) FILTER (excess > 0) AS last_breach,
       max(excess) AS peak_excess, first(day ORDER BY excess DESC, day) AS peak_date
FROM checked WHERE excess IS NOT NULL
GROUP BY customer_id HAVING breach_days > 0
