WITH pairs AS (
    SELECT *, ceil(reorder_point + greatest(safety_stock, 0))::BIGINT - stock_position AS need FROM reorder_inputs
), givers AS (
    SELECT
        *,
        least(available_qty, -need) AS spare,
        sum(spare) OVER (PARTITION BY sku_id ORDER BY spare DESC, warehouse_id) AS given
    FROM pairs
    WHERE spare > 0
), takers AS (
    SELECT *, sum(need) OVER (PARTITION BY sku_id ORDER BY need DESC, warehouse_id) AS taken
    FROM pairs
    WHERE stock_position <= reorder_point
)
SELECT
    sku_id,
    givers.warehouse_id AS from_warehouse_id,
    takers.warehouse_id AS to_warehouse_id,
    (least(given, taken) - greatest(given - spare, taken - takers.need))::BIGINT AS transfer_qty
FROM givers JOIN takers USING (sku_id)
WHERE transfer_qty > 0
