SELECT
    warehouse_id,
    date_trunc('month', order_timestamp)::DATE AS order_month,
    count(*) AS order_lines,
    sum(greatest(least(shipped_qty, ordered_qty), 0)) / sum(ordered_qty) AS fill_rate,
    avg(if(shipped_qty >= ordered_qty AND last_shipped_at::DATE <= customer_promised_delivery_date::DATE, 1, 0))
        AS on_time_in_full_share
FROM clean_sales JOIN order_fulfillment_audit USING (order_id, order_line)
WHERE is_valid_record AND ordered_qty > 0
    AND CASE status WHEN 'OPEN' THEN false WHEN 'CANCELLED' THEN cancel_reason = 'OUT_OF_STOCK' ELSE true END
GROUP BY ALL
