WITH dates AS (
    SELECT 'raw_sales' AS table_name, record_updated_at,
        ['order_timestamp_raw', 'customer_promised_delivery_date_raw'] AS names,
        [order_timestamp_raw, customer_promised_delivery_date_raw] AS texts
    FROM (SELECT 1) LEFT JOIN raw_sales ON true
    UNION ALL SELECT 'raw_fulfillments', record_updated_at, ['event_timestamp_raw'], [event_timestamp_raw]
    FROM (SELECT 1) LEFT JOIN raw_fulfillments ON true
    UNION ALL SELECT 'raw_movements', record_updated_at, ['movement_timestamp_raw'], [movement_timestamp_raw]
    FROM (SELECT 1) LEFT JOIN raw_movements ON true
    UNION ALL SELECT 'raw_snapshots', record_updated_at, ['snapshot_date_raw'], [snapshot_date_raw]
    FROM (SELECT 1) LEFT JOIN raw_snapshots ON true
    UNION ALL SELECT 'raw_purchase_orders', record_updated_at,
        ['po_date_raw', 'expected_delivery_date_raw', 'supplier_promised_ship_date_raw'],
        [po_date_raw, expected_delivery_date_raw, supplier_promised_ship_date_raw]
    FROM (SELECT 1) LEFT JOIN raw_purchase_orders ON true
    UNION ALL SELECT 'raw_shipments', record_updated_at,
        ['supplier_handover_date_raw', 'ship_date_raw', 'expected_arrival_date_raw'],
        [supplier_handover_date_raw, ship_date_raw, expected_arrival_date_raw]
    FROM (SELECT 1) LEFT JOIN raw_shipments ON true
    UNION ALL SELECT 'raw_receipts', record_updated_at,
        ['actual_receipt_date_raw', 'putaway_date_raw'], [actual_receipt_date_raw, putaway_date_raw]
    FROM (SELECT 1) LEFT JOIN raw_receipts ON true
    UNION ALL SELECT 'raw_product_scd', record_updated_at,
        ['effective_from_raw', 'effective_to_raw'], [effective_from_raw, effective_to_raw]
    FROM (SELECT 1) LEFT JOIN raw_product_scd ON true
    UNION ALL SELECT 'raw_policy_scd', record_updated_at,
        ['effective_from_raw', 'effective_to_raw'], [effective_from_raw, effective_to_raw]
    FROM (SELECT 1) LEFT JOIN raw_policy_scd ON true
    UNION ALL SELECT 'raw_fx_rates', record_updated_at, ['rate_date_raw'], [rate_date_raw]
    FROM (SELECT 1) LEFT JOIN raw_fx_rates ON true
), readings AS (
    SELECT
        table_name,
        column_name,
        if(table_name = 'raw_fulfillments', read_us_time(raw_text), read_time(raw_text))::DATE AS taken,
        if(table_name = 'raw_fulfillments', read_time(raw_text), read_us_time(raw_text))::DATE AS other,
        if(table_name = 'raw_fulfillments', read_us_time(record_updated_at), read_time(record_updated_at))::DATE
            AS written
    FROM (SELECT table_name, record_updated_at, unnest(names) AS column_name, unnest(texts) AS raw_text FROM dates)
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (taken <> other) AS ambiguous_rows,
    count(*) FILTER (abs(written - other) < abs(written - taken)) AS likely_misread_rows,
    max(abs(taken - other)) FILTER (abs(written - other) < abs(written - taken)) AS max_shift_days
FROM readings
GROUP BY table_name, column_name
