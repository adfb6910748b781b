WITH pairs AS (
    SELECT *, max(snapshot_day) OVER () AS today FROM latest_stock_position
)
SELECT
    warehouse_id, sku_id, today, supplier_id, lead_time_days, moq, reorder_point, safety_stock, available_qty,
    available_qty + (
        SELECT coalesce(sum(open_qty), 0)::BIGINT
        FROM open_purchase_orders AS item
        WHERE item.warehouse_id = pairs.warehouse_id AND item.sku_id = pairs.sku_id
    ) AS stock_position,
    (
        SELECT coalesce(sum(fulfilled_qty), 0)::BIGINT
        FROM clean_sales AS line
        WHERE line.warehouse_id = pairs.warehouse_id AND line.sku_id = pairs.sku_id
            AND is_valid_record AND order_timestamp::DATE BETWEEN today - 27 AND today
    ) AS sold_28d
FROM pairs JOIN clean_policy USING (warehouse_id, sku_id)
WHERE effective_from <= today AND today < coalesce(effective_to, 'infinity') AND supplier_id <> ''
    AND lead_time_days + moq + reorder_point + safety_stock IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY warehouse_id, sku_id ORDER BY effective_from DESC, supplier_id) = 1
