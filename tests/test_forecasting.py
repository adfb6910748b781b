"""Tests comparing forecasts with NumPy, iterative exponential smoothing and holdout data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from stockwarden.forecasting import jobs
from stockwarden.forecasting.backtest import (
    STANDARD_MODELS,
    compute_holdout_errors,
    rank_models,
)
from stockwarden.forecasting.changepoints import (
    changepoint_forecast,
    forecast_product_versions,
)
from stockwarden.forecasting.demand import aggregate_archived_demand, as_of_day
from stockwarden.forecasting.trend import trend_forecast
from stockwarden.statements import expand_query, build_statement
from tests.support import assert_same_rows, records, run_sql, sorted_tuples

MODELS = {**STANDARD_MODELS, "CHANGEPOINTS": changepoint_forecast}
WEEKLY_PATTERN = np.array([8, 4, 0, 0, 6, -9, -9])


def make_demand_df(spark, series):
    rows = [
        (product, date(2024, 7, 1) + timedelta(days=int(offset)), int(units))
        for product, sales in series.items()
        for offset, units in sales.items()
    ]
    return spark.createDataFrame(
        rows, "product_sk string, sale_date date, units bigint"
    )


def collect_forecasts(model, demand_df):
    forecasts = {}
    for product, _, units in sorted_tuples(model(demand_df, as_of_day(demand_df))):
        forecasts.setdefault(product, []).append(units)
    return forecasts


def test_trend_matches_least_squares_on_zero_filled_series(spark):
    rng = np.random.default_rng(1)
    series = {
        f"P{span}": {
            span % 9 + offset: rng.integers(-2, 40)
            for offset in (0, span - 1, *rng.integers(0, span, 12))
        }
        for span in range(2, 60)
    }
    horizon = np.arange(101, 131)
    expected = {}
    for product, sales in series.items():
        days = np.arange(min(sales), max(sales) + 1)
        units = np.array([sales.get(offset, 0) for offset in days])
        trend = np.polynomial.Polynomial.fit(days, units, 1)
        seasonal = [
            (
                (units - trend(days))[days % 7 == offset % 7].mean()
                if len(days) >= 14
                else 0
            )
            for offset in horizon
        ]
        expected[product] = np.rint(
            np.maximum(trend(horizon) + seasonal, 0).round(6)
        ).tolist()
    assert (
        collect_forecasts(
            trend_forecast, make_demand_df(spark, {**series, None: {100: 1}})
        )
        == expected
    )


def test_trend_rounds_half_to_even(spark):
    series = {"half": {0: 1, 3: 1}, "one and a half": {0: 3, 3: 3}}
    assert collect_forecasts(trend_forecast, make_demand_df(spark, series)) == {
        "half": [0] * 30,
        "one and a half": [2] * 30,
    }


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_edge_case_series(spark, model):
    series = {
        "constant": dict.fromkeys(range(40), 7),
        "two days": {5: 4, 6: 4},
        "nothing fulfilled": {0: 0, 30: 0},
        "returns": dict.fromkeys(range(20), -3),
        "misdated": {-200_000: 1, 0: 0},
        "one day": {3: 9},
        None: {0: 1, 41: 1},
    }
    levels = {
        "constant": 7,
        "two days": 4,
        "nothing fulfilled": 0,
        "returns": 0,
        "misdated": 0,
    }
    assert collect_forecasts(MODELS[model], make_demand_df(spark, series)) == {
        name: [level] * 30 for name, level in levels.items()
    }


def test_changepoint_model_captures_slope_change_missed_by_linear_trend(spark):
    rng = np.random.default_rng(2)
    days = np.arange(180)

    def compute_wape_by_model(slope_change):
        trend = 60 + 0.5 * days + slope_change * np.maximum(days - 80, 0)
        series = {
            f"P{n}": dict(
                enumerate(rng.poisson(trend + WEEKLY_PATTERN[(days + n) % 7]))
            )
            for n in range(20)
        }
        return dict(
            sorted_tuples(
                rank_models(
                    compute_holdout_errors(make_demand_df(spark, series), MODELS)
                ),
                "model",
                "wape",
            )
        )

    piecewise_wape = compute_wape_by_model(-1)
    linear_wape = compute_wape_by_model(0)
    assert piecewise_wape["CHANGEPOINTS"] < min(
        0.15, piecewise_wape["TREND_WEEKLY"] / 3, piecewise_wape["MOVING_AVERAGE"]
    )
    assert linear_wape["CHANGEPOINTS"] < 1.1 * linear_wape["TREND_WEEKLY"]


def test_holdout_quantities_do_not_leak_into_predictions(spark):
    history = {offset: offset % 5 for offset in range(40)}
    results = [
        sorted_tuples(
            compute_holdout_errors(
                make_demand_df(spark, {"P": {**history, 40: units, 69: 1}}), MODELS
            ),
            "model",
            "predicted_qty",
        )
        for units in (0, 10_000)
    ]
    assert results[0] == results[1]


def test_changepoint_and_trend_forecasts_cover_same_products_and_dates(
    spark, sample_dir
):
    predicted = sorted_tuples(jobs.sales_forecast_changepoints(spark, sample_dir))
    expected = sorted_tuples(
        run_sql(
            sample_dir,
            expand_query("SELECT product_sk, forecast_date FROM sales_forecast"),
        )
    )
    assert [row[:2] for row in predicted] == expected
    assert min(row[2] for row in predicted) == 0 < max(row[2] for row in predicted)


def test_model_comparison_uses_same_actuals_and_changepoint_model_has_lowest_wape(
    spark, data_dir
):
    source_dir = str(data_dir / "sf0.1")
    rows = {
        (row["grain"], row["model"]): row
        for row in records(jobs.forecast_model_comparison(spark, source_dir))
    }
    holdout_sql = """SELECT sum(fulfilled_qty)::BIGINT FROM clean_sales
        WHERE is_valid_record AND order_timestamp::DATE > (SELECT min(as_of) - 30 FROM forecast_calendar)"""
    sql = f"SELECT model, sum(predicted_qty) AS predicted, ({holdout_sql}) AS actual FROM forecast_backtest GROUP BY model"
    for model, predicted, actual in sorted_tuples(
        run_sql(source_dir, expand_query(sql))
    ):
        assert rows["VERSION", model]["predicted_qty"] == pytest.approx(predicted)
        assert [row["actual_qty"] for row in rows.values()] == [actual] * 6
    for grain in ("VERSION", "SKU"):
        assert rows[grain, "CHANGEPOINTS"]["wape"] < min(
            rows[grain, model]["wape"] for model in STANDARD_MODELS
        )


def test_forecast_is_zero_for_expired_versions_and_flat_for_short_trends(spark):
    demand_df = make_demand_df(
        spark,
        {"ending": dict.fromkeys(range(40), 7), "brief": {0: 1, 1: 4, 2: 7, 3: 10}},
    )
    products_df = spark.sql(
        "SELECT 'ending' AS product_sk, TIMESTAMP '2024-08-12' AS effective_to"
    )
    forecasts = collect_forecasts(
        lambda *_: forecast_product_versions(demand_df, products_df), demand_df
    )
    assert forecasts == {"ending": [7, 7] + [0] * 28, "brief": [13] * 30}


def test_changepoint_model_beats_baselines_on_sales_archive_holdout(spark, sample_dir):
    demand_df = aggregate_archived_demand(
        spark.read.parquet(f"{sample_dir}/demand_history.parquet")
    )
    wape_by_model = dict(
        sorted_tuples(
            rank_models(compute_holdout_errors(demand_df, MODELS)), "model", "wape"
        )
    )
    assert wape_by_model["CHANGEPOINTS"] < min(
        wape_by_model["TREND_WEEKLY"], wape_by_model["MOVING_AVERAGE"]
    )
    days_per_item = Counter(
        item
        for item, _, units in sorted_tuples(
            jobs.item_demand_forecast(spark, sample_dir)
        )
        if units >= 0
    )
    assert set(days_per_item.values()) == {30}


def test_sku_forecast_matches_version_forecast_with_one_version_per_sku(
    spark, sample_dir
):
    forecast_sql = build_statement("sales_forecast").replace(
        "FROM fact_sales",
        "FROM (SELECT sku_id AS product_sk, * FROM clean_sales WHERE is_valid_record)",
    )
    expected = run_sql(
        sample_dir, f"SELECT * RENAME (product_sk AS sku_id) FROM ({forecast_sql})"
    )
    assert_same_rows(jobs.sku_sales_forecast(spark, sample_dir), expected)


@pytest.mark.parametrize("source", ["sample_dir", "tangled_dir"])
def test_slow_seller_forecast_matches_iterative_croston_method(spark, request, source):
    def smooth(values):
        level = values[0]
        for value in values[1:]:
            level = 0.9 * level + 0.1 * value
        return level

    source_dir = request.getfixturevalue(source)
    sql = """SELECT sku_id, order_timestamp::DATE, sum(fulfilled_qty)::BIGINT AS units
        FROM clean_sales WHERE is_valid_record GROUP BY ALL HAVING units > 0"""
    demand_days = sorted_tuples(run_sql(source_dir, expand_query(sql)))
    expected = {}
    for sku in {row[0] for row in demand_days}:
        _, days, sizes = zip(*(row for row in demand_days if row[0] == sku))
        intervals = [(later - earlier).days for earlier, later in zip(days, days[1:])]
        if sum(intervals) > 2 * len(intervals):
            expected[sku] = pytest.approx(
                (
                    len(days),
                    smooth(sizes),
                    smooth(intervals),
                    smooth(sizes) / smooth(intervals),
                )
            )
    assert (
        expected
        and {
            row[0]: row[1:]
            for row in sorted_tuples(jobs.slow_seller_forecast(spark, source_dir))
        }
        == expected
    )
