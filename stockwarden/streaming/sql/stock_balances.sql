SELECT warehouse_id, sku_id, count(*) AS postings, sum(quantity)::BIGINT AS balance_qty,
    max(movement_timestamp) AS last_posted_at
FROM ledger_postings
GROUP BY ALL
