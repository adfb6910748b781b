WITH shipped AS (
    SELECT order_id, order_line, sum(qty) AS units, max(event_timestamp) AS last_shipped_at
    FROM (
        SELECT DISTINCT order_id, order_line, event_timestamp, warehouse_id, qty
        FROM clean_fulfillments
        WHERE is_valid_record AND event_type = 'SHIPPED'
    )
    GROUP BY ALL
)
SELECT
    order_id,
    order_line,
    fulfilled_qty,
    coalesce(units, 0)::BIGINT AS shipped_qty,
    last_shipped_at,
    CASE
        WHEN is_valid_record IS NULL THEN 'NO_VALID_ORDER'
        WHEN shipped_qty <> fulfilled_qty THEN if(shipped_qty < fulfilled_qty, 'UNDER_SHIPPED', 'OVER_SHIPPED')
        WHEN last_shipped_at::DATE > customer_promised_delivery_date::DATE THEN 'SHIPPED_LATE'
        ELSE 'OK'
    END AS audit_status
FROM (FROM clean_sales WHERE is_valid_record) NATURAL FULL JOIN shipped
