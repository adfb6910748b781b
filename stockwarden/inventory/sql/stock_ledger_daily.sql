SELECT
    warehouse_id,
    sku_id,
    movement_timestamp::DATE AS posting_day,
    sum(if(quantity > 0, quantity, 0))::BIGINT AS units_in,
    sum(if(quantity < 0, -quantity, 0))::BIGINT AS units_out,
    (sum(sum(quantity)) OVER (PARTITION BY warehouse_id, sku_id ORDER BY posting_day))::BIGINT AS closing_qty
FROM ledger_postings
GROUP BY warehouse_id, sku_id, posting_day
