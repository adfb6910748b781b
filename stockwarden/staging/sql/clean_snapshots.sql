SELECT *
FROM snapshot_updates
QUALIFY row_number() OVER (
    PARTITION BY warehouse_id, sku_id, snapshot_date::DATE
    ORDER BY record_updated_at DESC, ingestion_timestamp DESC, snapshot_date DESC, on_hand_qty DESC,
        reserved_qty DESC, damaged_qty DESC, source_timestamp DESC, batch_id DESC
) = 1
