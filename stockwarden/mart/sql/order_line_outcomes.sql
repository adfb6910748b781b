SELECT
    po_id,
    product_sk,
    ordered_qty,
    coalesce(received, 0)::BIGINT AS received_qty,
    ordered_qty - received_qty AS shortage_qty,
    handover_day - supplier_promised_ship_date::DATE AS supplier_delay_days,
    receipt_day - due_day AS carrier_delay_days,
    CASE
        WHEN trucks IS NULL THEN 'PENDING_SHIPMENT'
        WHEN received IS NULL THEN 'IN_TRANSIT'
        WHEN shortage_qty > 0 THEN 'SHORT_SHIPPED'
        WHEN supplier_delay_days > 0 THEN 'SUPPLIER_LATE'
        WHEN carrier_delay_days > 0 THEN 'CARRIER_LATE'
        ELSE 'ON_TIME'
    END AS fulfillment_status,
    supplier_id,
    status
FROM fact_purchase_orders
NATURAL LEFT JOIN (
    SELECT po_id, product_sk, sum(received_qty) AS received, max(actual_receipt_date)::DATE AS receipt_day
    FROM fact_receipts
    GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT
        po_id,
        count(*) AS trucks,
        max(supplier_handover_date)::DATE AS handover_day,
        max(expected_arrival_date)::DATE AS due_day
    FROM fact_shipments
    GROUP BY ALL
)
