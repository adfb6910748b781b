WITH RECURSIVE days AS (
    SELECT warehouse_id, sku_id, 0 AS day, stock_position AS stock, 0::BIGINT AS lost, []::BIGINT[] AS placed
    FROM reorder_inputs
    UNION ALL
    SELECT
        warehouse_id,
        sku_id,
        day + 1,
        remaining,
        lost + greatest(demand - morning, 0),
        list_append(
            placed,
            if(cover <= reorder_point, greatest(1, ceil(moq), ceil(reorder_point + safety_stock - cover)), 0)::BIGINT
        )
    FROM (
        SELECT
            *,
            greatest(day + 1 - greatest(lead_time_days, 1), 0) AS due,
            stock + coalesce(placed[due], 0) AS morning,
            (day + 1) * greatest(sold_28d, 0) // 28 - day * greatest(sold_28d, 0) // 28 AS demand,
            greatest(morning - demand, 0) AS remaining,
            remaining + coalesce(list_sum(placed[due + 1:]), 0)::BIGINT AS cover
        FROM days NATURAL JOIN reorder_inputs
        WHERE day < 30
    )
)
SELECT
    warehouse_id,
    sku_id,
    len([units FOR units IN placed IF units > 0]) AS planned_orders,
    list_sum(placed)::BIGINT AS planned_qty,
    today + list_position([units > 0 FOR units IN placed], true) AS first_order_day,
    lost AS lost_qty,
    stock AS closing_qty
FROM days NATURAL JOIN reorder_inputs
WHERE day = 30
