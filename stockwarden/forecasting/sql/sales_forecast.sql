WITH series AS (
    SELECT product_sk, units, sale_date - (SELECT min(as_of) FROM forecast_calendar) AS x FROM daily_sales_series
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
)
SELECT
    product_sk,
    forecast_date,
    round_even(round(greatest(level + slope * step + coalesce(residual, 0), 0), 6), 0)::BIGINT AS predicted_sales_qty
FROM (SELECT *, unnest(range(1, 31)) AS step FROM lines)
NATURAL JOIN (SELECT *, step % 7 AS weekday FROM forecast_calendar)
NATURAL LEFT JOIN weekdays
