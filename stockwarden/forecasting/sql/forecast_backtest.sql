WITH numbered AS (
    SELECT *, sale_date - (SELECT min(as_of) FROM forecast_calendar) + 30 AS x FROM daily_sales_series
), series AS (
    SELECT product_sk, units, x
    FROM numbered
    WHERE x <= 0
    QUALIFY x <= max(if(is_filled, NULL, x)) OVER (PARTITION BY product_sk)
), lines AS (
    SELECT
        product_sk,
        count(*) AS days,
        regr_slope(units, x) AS slope,
        regr_intercept(units, x) AS level,
        list_avg(list(units ORDER BY x DESC)[:28]) AS recent_mean
    FROM series
    GROUP BY ALL
    HAVING days >= 2
), weekdays AS (
    SELECT product_sk, (x % 7 + 7) % 7 AS weekday, avg(units - level - slope * x) AS residual
    FROM series NATURAL JOIN lines
    WHERE days >= 14
    GROUP BY ALL
), scored AS (
    SELECT
        product_sk,
        coalesce(units, 0) AS actual,
        unnest(['TREND_WEEKLY', 'MOVING_AVERAGE']) AS model,
        unnest([
            round_even(round(greatest(level + slope * x + coalesce(residual, 0), 0), 6), 0), greatest(recent_mean, 0)
        ]) AS predicted
    FROM (SELECT *, x % 7 AS weekday FROM (SELECT *, unnest(range(1, 31)) AS x FROM lines))
    NATURAL LEFT JOIN weekdays
    NATURAL LEFT JOIN numbered
)
SELECT
    product_sk,
    model,
    sum(actual)::BIGINT AS actual_qty,
    sum(predicted) AS predicted_qty,
    sum(abs(actual - predicted)) AS absolute_error,
    if(actual_qty > 0, absolute_error / actual_qty, NULL) AS wape,
    avg(abs(actual - predicted) / actual) FILTER (actual > 0) AS mape
FROM scored
GROUP BY product_sk, model
