SELECT
    scan.* EXCLUDE (missing_field),
    verdict.reason IS NULL AS is_valid_record,
    verdict.reason AS exception_reason
FROM latest_scans AS scan
LEFT JOIN clean_purchase_orders AS line ON line.po_id = scan.po_id AND line.sku_id = scan.sku_id,
LATERAL (
    SELECT CASE
        WHEN missing_field IS NOT NULL THEN missing_field
        WHEN line.po_id IS NULL THEN 'ORPHAN_RECEIPT'
        WHEN actual_receipt_date < po_date THEN 'TIMETRAVEL_RECEIPT'
        WHEN received_qty < 0 THEN 'INVALID_NEGATIVE_RECEIVED_QTY'
        WHEN rejected_qty < 0 THEN 'INVALID_NEGATIVE_REJECTED_QTY'
        WHEN putaway_date < actual_receipt_date THEN 'TIMETRAVEL_PUTAWAY_BEFORE_RECEIPT'
    END AS reason
) AS verdict
