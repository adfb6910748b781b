SELECT *, count(*) OVER (PARTITION BY shipment_id, po_id) AS copies
FROM clean_shipments AS shipment
QUALIFY row_number() OVER (
    PARTITION BY shipment_id, po_id
    ORDER BY record_updated_at DESC, ingestion_timestamp DESC, tracking_id DESC, carrier_id DESC,
        supplier_handover_date DESC, ship_date DESC, expected_arrival_date DESC, destination_warehouse_id DESC,
        source_system DESC, batch_id DESC
) = 1
