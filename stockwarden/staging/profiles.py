"""Profile how raw strings are parsed, to verify a feed's formats before relying on it.

Dates and amounts are aggregated first, so that each distinct string is parsed only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from stockwarden.functions.fields import (
    GROUPED_MONEY,
    LOCAL_TIME,
    MONEY,
    MONTH_FIRST_TIME,
    TIME,
)
from stockwarden.operators.typed import Fields, cast_columns, with_parsed_columns


def parse_non_time_fields(raw: DataFrame, fields: Fields) -> DataFrame:
    """Cast all non-timestamp fields to their types, keeping every row."""
    time_types = (TIME, MONTH_FIRST_TIME, LOCAL_TIME)
    return cast_columns(
        raw,
        {
            name: field_type
            for name, field_type in fields.items()
            if field_type not in time_types
        },
    )


def profile_day_first_dates(raw: DataFrame, column: str) -> DataFrame:
    """Return each distinct string in a column with its row count and parsed timestamp."""
    return with_parsed_columns(
        _value_counts(raw.select(column), "row_count"), "raw_text", {"parsed_at": TIME}
    )


def profile_month_first_dates(raw: DataFrame, column: str) -> DataFrame:
    """Parse each distinct string month-first and flag those where day-first parsing gives a different timestamp."""
    parsers = {"parsed_at": MONTH_FIRST_TIME, "day_first": TIME}
    return with_parsed_columns(
        _value_counts(raw.select(column), "row_count"), "raw_text", parsers
    ).selectExpr(
        "raw_text",
        "row_count",
        "parsed_at",
        "coalesce(parsed_at != day_first, false) AS differs",
    )


def extract_raw_amounts(
    raw_sales: DataFrame, raw_purchase_orders: DataFrame
) -> DataFrame:
    """Stack all raw price, discount and cost strings into a single column."""
    sales = raw_sales.selectExpr(
        "stack(2, unit_price_foreign_raw, discount_amount_foreign_raw)"
    )
    return sales.union(raw_purchase_orders.select("unit_cost_foreign_raw"))


def profile_plain_amounts(raw_amounts: DataFrame) -> DataFrame:
    """Return each distinct string with its count and the amount that the clean layer parses from it."""
    return with_parsed_columns(
        _value_counts(raw_amounts, "value_count"), "raw_text", {"amount": MONEY}
    )


def profile_grouped_amounts(raw_amounts: DataFrame) -> DataFrame:
    """Parse each distinct string allowing thousands separators, and flag amounts that the plain parser misses."""
    parsers = {"amount": GROUPED_MONEY, "plain": MONEY}
    return with_parsed_columns(
        _value_counts(raw_amounts, "value_count"), "raw_text", parsers
    ).selectExpr(
        "raw_text",
        "value_count",
        "amount",
        "amount IS NOT NULL AND plain IS NULL AS rescued",
    )


def _value_counts(df: DataFrame, count_as: str) -> DataFrame:
    return (
        df.toDF("raw_text").dropna().groupBy("raw_text").agg(count("*").alias(count_as))
    )
