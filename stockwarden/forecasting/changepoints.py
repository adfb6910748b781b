"""Forecasting with trend changepoints, based on Taylor and Letham, "Forecasting at Scale" (2018).

Each product is modelled as a piecewise linear trend plus weekly seasonality. Candidate changepoints
are evenly spaced, and a Laplace prior keeps slope changes sparse. After the last sale the trend is
damped, more strongly for shorter histories. Each Spark task receives a batch of products, with one
row of daily totals per product, and fits the whole batch with vectorized NumPy operations.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pandas_udf, posexplode, unix_date

from stockwarden.forecasting.demand import (
    HORIZON_DAYS,
    as_of_day,
    filter_known_products,
)
from stockwarden.forecasting.trend import WEEKLY_PATTERN_MIN_DAYS

# Pickle this module's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_FLEXIBILITY = 0.05

# Restrict changepoints to the first 80% of a series, leaving enough data to fit the final slope.
_CHANGEPOINTS = np.linspace(0, 0.8, 26)[1:]
_HARMONICS = np.arange(1, 4)
# Prior variances of the intercept, slope and weekly terms, for units scaled by the product's peak.
_FIXED_PRIOR_VARIANCES = np.array([5.0**2] * 2 + [10.0**2] * 2 * len(_HARMONICS))
_NOISE_FLOOR = 1e-9
_ITERATIONS = 30
_PRODUCTS_PER_SOLVE = 512
_DAYS_PER_BLOCK = 8192
# Damping caps trend extrapolation at this fraction of the training span, regardless of the horizon.
_TREND_EXTRAPOLATION_RATIO = 1 / 3


def changepoint_forecast(
    demand: DataFrame, as_of: Column, flexibility: float = DEFAULT_FLEXIBILITY
) -> DataFrame:
    """Forecast daily non-negative integer units after ``as_of`` for products with at least two days of history.

    ``flexibility`` is the scale of the prior on slope changes: higher values let the trend change more readily.
    """

    @pandas_udf("array<bigint>")
    def predict(days: pd.Series, units: pd.Series, as_of_days: pd.Series) -> pd.Series:
        predictions = []
        for start in range(0, len(days), _PRODUCTS_PER_SOLVE):
            batch = slice(start, start + _PRODUCTS_PER_SOLVE)
            predictions.extend(
                _predict(
                    days.iloc[batch], units.iloc[batch], as_of_days.iloc[0], flexibility
                )
            )
        return pd.Series(predictions, dtype=object)

    history_df = (
        filter_known_products(demand)
        .groupBy("product_sk")
        .agg(
            expr(
                "sort_array(collect_list(struct(unix_date(sale_date) AS day, double(units) AS units))) AS sales"
            )
        )
        .where("size(sales) >= 2")
        .hint("rebalance")
        .withColumn("as_of", as_of)
    )
    predicted = posexplode(predict("sales.day", "sales.units", unix_date("as_of")))
    return history_df.select(
        "product_sk", "as_of", predicted.alias("step", "predicted_sales_qty")
    ).selectExpr(
        "product_sk",
        "date_add(as_of, step + 1) AS forecast_date",
        "predicted_sales_qty",
    )


def forecast_product_versions(
    demand: DataFrame,
    products: DataFrame,
    as_of: Column | None = None,
    flexibility: float = DEFAULT_FLEXIBILITY,
) -> DataFrame:
    """Run ``changepoint_forecast`` per product version, predicting 0 from each version's ``effective_to`` onward."""
    forecast_df = changepoint_forecast(
        demand, as_of_day(demand) if as_of is None else as_of, flexibility
    )
    return forecast_df.join(
        products.select("product_sk", "effective_to"), "product_sk", "left"
    ).selectExpr(
        "product_sk",
        "forecast_date",
        "IF(forecast_date >= effective_to, 0, predicted_sales_qty) AS predicted_sales_qty",
    )


def _predict(
    days: pd.Series, units: pd.Series, as_of: int, flexibility: float
) -> list[np.ndarray]:
    """Fit and forecast a batch of products from sparse daily sales. The Gram matrices account for zero-sales days."""
    spans = [int(sale_days[-1] - sale_days[0]) + 1 for sale_days in days]
    gram_by_span = {span: _compute_gram_matrix(span) for span in set(spans)}
    peaks = [max(np.abs(y).max(), 1.0) for y in units]
    scaled_units = [y / peak for y, peak in zip(units, peaks)]
    coefficients = _fit_map_coefficients(
        gram=np.stack([gram_by_span[span] for span in spans]),
        moments=np.stack(
            [
                y @ _build_design_matrix(sale_days - sale_days[0], span)
                for sale_days, y, span in zip(days, scaled_units, spans)
            ]
        ),
        squares=np.array([y @ y for y in scaled_units]),
        spans=np.array(spans),
        flexibility=flexibility,
    )
    forecast_days = as_of + np.arange(1, HORIZON_DAYS + 1)
    return [
        np.rint(
            np.maximum(
                _build_design_matrix(forecast_days - sale_days[0], span) @ beta * peak,
                0,
            )
        ).astype(np.int64)
        for sale_days, span, peak, beta in zip(days, spans, peaks, coefficients)
    ]


def _build_design_matrix(offsets: np.ndarray, span: int) -> np.ndarray:
    """Build intercept, slope, weekly Fourier and changepoint hinge features for day offsets from the series start."""
    scaled_time = offsets[:, None] / (span - 1)
    scaled_time = np.minimum(scaled_time, 1) - _TREND_EXTRAPOLATION_RATIO * np.expm1(
        np.minimum(1 - scaled_time, 0) / _TREND_EXTRAPOLATION_RATIO
    )
    angles = 2 * np.pi * (offsets[:, None] % 7) * _HARMONICS / 7
    weekly_terms = np.hstack([np.sin(angles), np.cos(angles)]) * (
        span >= WEEKLY_PATTERN_MIN_DAYS
    )
    return np.hstack(
        [
            np.ones_like(scaled_time),
            scaled_time,
            weekly_terms,
            np.maximum(scaled_time - _CHANGEPOINTS, 0),
        ]
    )


def _compute_gram_matrix(span: int) -> np.ndarray:
    """Compute the Gram matrix in blocks to bound memory, since one misdated sale can extend a series by centuries."""
    starts = range(0, span, _DAYS_PER_BLOCK)
    blocks = (
        _build_design_matrix(np.arange(start, min(start + _DAYS_PER_BLOCK, span)), span)
        for start in starts
    )
    return sum(block.T @ block for block in blocks)


def _fit_map_coefficients(
    gram: np.ndarray,
    moments: np.ndarray,
    squares: np.ndarray,
    spans: np.ndarray,
    flexibility: float,
) -> np.ndarray:
    """Fit MAP coefficients by iteratively reweighted ridge regression, re-estimating each product's noise variance."""
    num_fixed = len(_FIXED_PRIOR_VARIANCES)
    variances = np.tile(
        np.concatenate(
            [_FIXED_PRIOR_VARIANCES, np.full(len(_CHANGEPOINTS), flexibility)]
        ),
        (len(spans), 1),
    )
    noise_variance = np.maximum(squares / spans, _NOISE_FLOOR)
    identity = np.eye(gram.shape[1])
    for _ in range(_ITERATIONS):
        scale = np.sqrt(variances)
        system_matrix = (
            gram * scale[:, :, None] * scale[:, None, :]
            + noise_variance[:, None, None] * identity
        )
        coefficients = (
            scale
            * np.linalg.solve(system_matrix, (scale * moments)[:, :, None])[:, :, 0]
        )
        explained_ss = np.sum(
            coefficients * (2 * moments - (gram @ coefficients[:, :, None])[:, :, 0]),
            axis=1,
        )
        noise_variance = np.maximum((squares - explained_ss) / spans, _NOISE_FLOOR)
        variances[:, num_fixed:] = flexibility * np.abs(coefficients[:, num_fixed:])
    return coefficients
