WITH lead_times AS (
    SELECT supplier_id, avg(days) AS mean_lead_days, var_pop(days) AS lead_variance
    FROM (
        SELECT supplier_id, greatest(arrival_day - po_date::DATE, 0) AS days
        FROM clean_purchase_orders
        NATURAL JOIN (
            SELECT po_id, min(actual_receipt_date)::DATE AS arrival_day
            FROM clean_receipts
            WHERE is_valid_record
            GROUP BY ALL
        )
        WHERE is_valid_record
        QUALIFY po_line = min(po_line) OVER (PARTITION BY po_id)
    )
    GROUP BY ALL
), demand AS (
    SELECT warehouse_id, sku_id, avg(coalesce(units, 0)) AS mean_daily_qty, var_pop(coalesce(units, 0)) AS variance
    FROM (SELECT warehouse_id, sku_id, today - unnest(range(91))::INTEGER AS day FROM reorder_inputs)
    NATURAL LEFT JOIN (
        SELECT warehouse_id, sku_id, order_timestamp::DATE AS day, sum(ordered_qty) AS units
        FROM clean_sales
        WHERE is_valid_record
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    warehouse_id, sku_id, supplier_id, mean_daily_qty, mean_lead_days,
    safety_stock::DOUBLE AS agreed_safety_stock,
    1.644853626951 * sqrt(mean_lead_days * variance + mean_daily_qty ** 2 * lead_variance) AS needed_safety_stock
FROM reorder_inputs NATURAL JOIN demand NATURAL LEFT JOIN lead_times
