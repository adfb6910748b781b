WITH counts AS (
    SELECT
        *,
        count(nullif(on_hand_qty, 0)) OVER by_day AS stocked_counts,
        lead(snapshot_date::DATE) OVER by_day AS next_day
    FROM clean_snapshots
    WHERE is_valid_record
    WINDOW by_day AS (PARTITION BY warehouse_id, sku_id ORDER BY snapshot_date)
)
SELECT
    warehouse_id,
    sku_id,
    min(snapshot_date)::DATE AS first_day,
    max(snapshot_date)::DATE AS last_day,
    count(*) AS zero_counts,
    last(next_day ORDER BY snapshot_date) AS restocked_day,
    restocked_day - first_day AS days_out
FROM counts
WHERE on_hand_qty = 0
GROUP BY warehouse_id, sku_id, stocked_counts
