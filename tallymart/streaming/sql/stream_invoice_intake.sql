SELECT date_trunc('hour', sent_at) AS hour_start, kind, count(*) AS messages,
       coalesce(sum(len(positions)), 0)::BIGINT AS position_count,
       coalesce(sum(list_sum([item.quantity FOR item IN positions])), 0)::BIGINT AS units,
       count(*) - count(invoice_id) AS without_invoice_id
FROM (SELECT DISTINCT * FROM invoice_feed)
GROUP BY ALL
