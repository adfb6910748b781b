WITH counted AS (
    SELECT warehouse_id, product_sk, on_hand_qty FROM fact_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER ()
)
SELECT
    warehouse_id,
    product_sk,
    coalesce(received, 0)::BIGINT AS total_received_qty,
    coalesce(moved_in, 0)::BIGINT AS total_transferred_in_qty,
    coalesce(moved_out, 0)::BIGINT AS total_transferred_out_qty,
    coalesce(sold, 0)::BIGINT AS total_sold_qty,
    total_received_qty + total_transferred_in_qty - total_transferred_out_qty - total_sold_qty
        AS calculated_physical_qty,
    coalesce(on_hand_qty, 0) AS wms_reported_qty,
    wms_reported_qty - calculated_physical_qty AS discrepancy_qty,
    CASE sign(discrepancy_qty) WHEN 1 THEN 'FALSE_STOCK' WHEN -1 THEN 'MISSING_STOCK' ELSE 'ACCURATE' END
        AS discrepancy_status
FROM counted
NATURAL FULL JOIN (SELECT warehouse_id, product_sk, sum(received_qty) AS received FROM fact_receipts GROUP BY ALL)
NATURAL FULL JOIN (SELECT warehouse_id, product_sk, sum(fulfilled_qty) AS sold FROM fact_sales GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT to_warehouse_id AS warehouse_id, product_sk, sum(quantity) AS moved_in FROM fact_movements GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT from_warehouse_id AS warehouse_id, product_sk, sum(quantity) AS moved_out FROM fact_movements GROUP BY ALL
)
