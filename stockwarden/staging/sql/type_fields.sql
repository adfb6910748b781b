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
    read_flag(is_current_raw) AS is_current,
    read_code(source_system) AS source_system,
    read_batch(batch_id) AS batch_id
FROM raw_policy_scd
