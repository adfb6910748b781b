SELECT
    warehouse_id, sku_id, supplier_id, lead_time_days, stock_position, sold_28d,
    if(
        stock_position > reorder_point,
        0,
        greatest(0, ceil(moq), ceil(ceil(sold_28d * lead_time_days + 28 * (safety_stock - stock_position)) / 28))
    )::BIGINT AS reorder_qty
FROM reorder_inputs
