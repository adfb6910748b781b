SELECT receipt_id, sku_id, po_id, received_qty, coalesce(lines, 0) AS order_lines, po_date,
    CASE
        WHEN missing_field IS NOT NULL THEN missing_field
        WHEN lines IS NULL THEN 'ORPHAN_RECEIPT'
        WHEN actual_receipt_date < po_date THEN 'TIMETRAVEL_RECEIPT'
        WHEN received_qty < 0 THEN 'INVALID_NEGATIVE_RECEIVED_QTY'
        WHEN rejected_qty < 0 THEN 'INVALID_NEGATIVE_REJECTED_QTY'
        WHEN putaway_date < actual_receipt_date THEN 'TIMETRAVEL_PUTAWAY_BEFORE_RECEIPT'
    END AS exception_reason
FROM latest_scans
NATURAL LEFT JOIN (
    SELECT po_id, sku_id, count(*) AS lines, min(po_date) AS po_date FROM clean_purchase_orders GROUP BY ALL
)
