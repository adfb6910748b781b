WITH sales AS (
    SELECT *, order_timestamp::DATE AS day, max(order_timestamp::DATE) OVER () - 29 AS holdout_start FROM fact_sales
), start AS (
    SELECT max(holdout_start) AS holdout_start, max(day) FILTER (day < holdout_start) AS as_of FROM sales
), mentioned AS (
    SELECT warehouse_id, product_sk, -fulfilled_qty AS units FROM sales WHERE day < holdout_start
    UNION ALL
    SELECT warehouse_id, product_sk, received_qty FROM fact_receipts, start WHERE actual_receipt_date < holdout_start
    UNION ALL
    SELECT warehouse_id, product_sk, 0 FROM fact_snapshots, start WHERE snapshot_date < holdout_start
    QUALIFY snapshot_date = max(snapshot_date) OVER ()
), moved AS (
    SELECT unnest([to_warehouse_id, from_warehouse_id]) AS warehouse_id, product_sk,
        unnest([quantity, -quantity]) AS units
    FROM fact_movements, start
    WHERE movement_timestamp < holdout_start
), stocks AS (
    SELECT product_sk, sum(units) AS stock
    FROM (FROM mentioned UNION ALL FROM moved SEMI JOIN mentioned USING (warehouse_id, product_sk))
    WHERE product_sk IS NOT NULL
    GROUP BY ALL
), sold AS (
    SELECT product_sk, day - as_of AS x, sum(fulfilled_qty) AS units FROM sales, start WHERE day <= as_of GROUP BY ALL
), series AS (
    SELECT product_sk, x, coalesce(units, 0) AS units
    FROM (SELECT product_sk, unnest(generate_series(min(x), max(x))) AS x FROM sold GROUP BY product_sk)
    NATURAL LEFT JOIN sold
), lines AS (
    SELECT product_sk, count(*) AS days, regr_slope(units, x) AS slope, regr_intercept(units, x) AS level
    FROM series
    GROUP BY ALL
    HAVING days >= 2
), weekdays AS (
    SELECT product_sk, (x % 7 + 7) % 7 AS weekday, avg(units - level - slope * x) AS residual
    FROM series NATURAL JOIN lines
    WHERE days >= 14
    GROUP BY ALL
), used_up AS (
    SELECT product_sk, step
    FROM (SELECT *, step % 7 AS weekday FROM (SELECT *, unnest(range(1, 31)) AS step FROM lines))
    NATURAL JOIN stocks
    NATURAL LEFT JOIN weekdays
    QUALIFY stock <= sum(round_even(round(greatest(level + slope * step + coalesce(residual, 0), 0), 6), 0))
        OVER (PARTITION BY product_sk ORDER BY step)
), short AS (
    SELECT product_sk, min(day) AS first_short_day, sum(ordered_qty - fulfilled_qty) AS lost
    FROM sales
    WHERE day >= holdout_start AND ordered_qty > fulfilled_qty
        AND (status = 'PARTIAL' OR status = 'CANCELLED' AND cancel_reason = 'OUT_OF_STOCK')
    GROUP BY ALL
)
SELECT
    product_sk,
    CASE
        WHEN stock <= 0 THEN 'OUT_OF_STOCK'
        WHEN step IS NULL THEN 'HEALTHY'
        WHEN step <= 14 THEN 'CRITICAL_REORDER'
        ELSE 'WARNING_LOW_STOCK'
    END AS risk_status,
    (SELECT as_of FROM start) + step::INT AS projected_stockout_date,
    first_short_day,
    coalesce(lost, 0)::BIGINT AS lost_units,
    CASE
        WHEN risk_status <> 'HEALTHY' AND lost IS NOT NULL THEN 'HIT'
        WHEN risk_status <> 'HEALTHY' THEN 'FALSE_ALARM'
        WHEN lost IS NOT NULL THEN 'MISSED'
        ELSE 'QUIET'
    END AS outcome,
    first_short_day - (SELECT as_of FROM start) - step AS days_early
FROM stocks
NATURAL LEFT JOIN (SELECT product_sk, min(step) AS step FROM used_up GROUP BY ALL)
NATURAL LEFT JOIN short
