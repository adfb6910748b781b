WITH typed AS (
    SELECT
        read_id(sku_id_raw) AS sku_id,
        read_code(category_raw) AS category,
        read_code(brand_raw) AS brand,
        read_code(pack_size_raw) AS pack_size,
        read_code(product_status_raw) AS product_status,
        read_time(effective_from_raw) AS effective_from,
        read_time(effective_to_raw) AS effective_to,
        read_flag(is_current_raw) AS is_current,
        read_code(source_system) AS source_system,
        read_local_time(record_updated_at) AS record_updated_at,
        read_local_time(ingestion_timestamp) AS ingestion_timestamp,
        read_batch(batch_id) AS batch_id
    FROM raw_product_scd
), latest AS (
    FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY sku_id, effective_from
        ORDER BY record_updated_at DESC, ingestion_timestamp DESC, category DESC, brand DESC, pack_size DESC,
            product_status DESC, effective_to DESC, is_current DESC, source_system DESC, batch_id DESC
    ) = 1
), ordered AS (
    SELECT *, lead(effective_from) OVER history AS successor
    FROM latest
    WINDOW history AS (PARTITION BY sku_id ORDER BY effective_from NULLS FIRST)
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
    sku_id, category, brand, pack_size, product_status,
    effective_from,
    if(scd_status = 'OVERLAP', successor - to_seconds(1), effective_to) AS effective_to,
    if(successor IS NULL, is_current, false) AS is_current,
    successor AS next_effective_from,
    scd_status, source_system, record_updated_at, ingestion_timestamp, batch_id,
    sku_id IS NOT NULL AS is_valid_record
FROM graded
