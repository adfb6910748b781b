SELECT warehouse_id, event_type, date_trunc('hour', event_timestamp) AS hour_start,
    count(*) AS event_count, sum(qty)::BIGINT AS units
FROM (
    SELECT DISTINCT order_id, order_line, event_timestamp, warehouse_id, event_type, qty
    FROM clean_fulfillments
    WHERE is_valid_record
)
GROUP BY ALL
