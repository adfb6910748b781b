SELECT
    po_id,
    sku_id,
    warehouse_id,
    expected_day,
    ordered::BIGINT AS ordered_qty,
    coalesce(received, 0)::BIGINT AS received_qty,
    ordered_qty - received_qty AS open_qty
FROM (
    SELECT po_id, sku_id, warehouse_id, max(expected_delivery_date)::DATE AS expected_day, sum(ordered_qty) AS ordered
    FROM clean_purchase_orders
    WHERE is_valid_record AND status NOT IN ('CANCELLED', 'CLOSED')
    GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT po_id, sku_id, warehouse_id, sum(received_qty) AS received
    FROM (SELECT DISTINCT ON (receipt_id, sku_id) * FROM clean_receipts WHERE is_valid_record)
    GROUP BY ALL
)
WHERE open_qty > 0
