WITH typed AS (
    SELECT
        read_id(supplier_id_raw) AS supplier_id,
        read_id(sku_id_raw) AS sku_id,
        read_code(warehouse_id_raw) AS warehouse_id,
        read_integer(lead_time_days_raw) AS lead_time_days,
        read_decimal(moq_raw) AS moq,
        read_decimal(reorder_point_raw) AS reorder_point,
        read_decimal(safety_stock_raw) AS safety_stock,
        read_decimal(unit_cost_foreign_raw) AS unit_cost_foreign,
        read_code(currency_code_raw) AS currency_code,
        read_time(effective_from_raw) AS effective_from,
        read_time(effective_to_raw) AS effective_to,
        read_flag(is_current_raw) AS is_current,
        read_code(source_system) AS source_system,
        read_local_time(record_updated_at) AS record_updated_at,
        read_local_time(ingestion_timestamp) AS ingestion_timestamp,
        read_batch(batch_id) AS batch_id
    FROM raw_policy_scd
), latest AS (
    FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY supplier_id, sku_id, warehouse_id, effective_from
        ORDER BY record_updated_at DESC, ingestion_timestamp DESC, lead_time_days DESC, moq DESC, reorder_point DESC,
            safety_stock DESC, unit_cost_foreign DESC, currency_code DESC, effective_to DESC, is_current DESC,
            source_system DESC, batch_id DESC
    ) = 1
), ordered AS (
    SELECT *, lead(effective_from) OVER history AS successor
    FROM latest
    WINDOW history AS (PARTITION BY supplier_id, sku_id, warehouse_id ORDER BY effective_from NULLS FIRST)
), graded AS (
    SELECT *, CASE
        WHEN effective_from IS NULL THEN 'MISSING_START_DATE'
        WHEN effective_to < effective_from THEN 'END_BEFORE_START'
        WHEN successor <= effective_to THEN 'OVERLAP'
        ELSE 'OK'
    END AS scd_status
    FROM ordered
)
SELECT
    supplier_id, sku_id, warehouse_id, lead_time_days, moq, reorder_point, safety_stock, unit_cost_foreign,
    currency_code,
    effective_from,
    if(scd_status = 'OVERLAP', successor - to_seconds(1), effective_to) AS effective_to,
    if(successor IS NULL, is_current, false) AS is_current,
    successor AS next_effective_from,
    scd_status, source_system, record_updated_at, ingestion_timestamp, batch_id
FROM graded
