WITH layers AS (
    SELECT
        *,
        max(posting_day) OVER () - posting_day AS age,
        least(
            units_in,
            sum(units_in) OVER (PARTITION BY warehouse_id, sku_id ORDER BY posting_day)
                - sum(units_out) OVER (PARTITION BY warehouse_id, sku_id)
        ) AS remaining
    FROM stock_ledger_daily
)
SELECT
    warehouse_id,
    sku_id,
    last(closing_qty ORDER BY posting_day) AS ledger_qty,
    coalesce(sum(remaining) FILTER (remaining > 0 AND age > 30), 0)::BIGINT AS over_30_days_qty,
    coalesce(sum(remaining) FILTER (remaining > 0 AND age > 90), 0)::BIGINT AS over_90_days_qty,
    sum(greatest(remaining, 0) * age) / ledger_qty AS mean_age_days,
    min(posting_day) FILTER (remaining > 0) AS oldest_day
FROM layers
GROUP BY warehouse_id, sku_id
HAVING ledger_qty > 0
