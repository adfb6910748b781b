"""Measure the impact of parsing ambiguous dates with a fixed day/month order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stockwarden.functions.fields import MONTH_FIRST_TIME, TIME
from stockwarden.operators.frames import create_literal_df, union_all
from stockwarden.operators.typed import with_parsed_columns
from stockwarden.sources.feeds import AUDIT_COLUMNS
from stockwarden.staging import master, orders, procurement, stock, transport

# Field definitions for each feed that contains business dates.
DATED_FEEDS = {
    "sales": orders.SALES_FIELDS,
    "fulfillments": orders.FULFILLMENT_FIELDS,
    "movements": stock.MOVEMENT_FIELDS,
    "snapshots": stock.SNAPSHOT_FIELDS,
    "purchase_orders": procurement.PURCHASE_ORDER_FIELDS,
    "shipments": transport.SHIPMENT_FIELDS,
    "receipts": procurement.RECEIPT_FIELDS,
    "product_scd": master.PRODUCT_FIELDS,
    "policy_scd": master.POLICY_FIELDS,
    "fx_rates": master.RATE_FIELDS,
}


def profile_ambiguous_dates(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ambiguous and likely misparsed values per raw feed and business date column.

    Records are written close to their business dates, so the interpretation nearest to ``record_updated_at``
    is assumed correct and compared with the result of the feed's parser. ``max_shift_days`` is the
    largest error among the misparsed dates.
    """
    unpivoted_dfs, column_keys = [], []
    for feed, df in raw_tables.items():
        date_columns = {
            f"{name}_raw": field_type is MONTH_FIRST_TIME
            for name, field_type in DATED_FEEDS[feed].items()
            if field_type in (TIME, MONTH_FIRST_TIME) and name not in AUDIT_COLUMNS
        }
        stack_args = ", ".join(
            f"'{column}', {column}, {is_month_first}"
            for column, is_month_first in date_columns.items()
        )
        unpivot_expr = f"stack({len(date_columns)}, {stack_args}) AS (column_name, text, is_month_first)"
        unpivoted_dfs.append(
            df.selectExpr(
                f"'raw_{feed}' AS table_name", unpivot_expr, "record_updated_at"
            )
        )
        column_keys += [(f"raw_{feed}", column) for column in date_columns]

    year_last_dates = union_all(unpivoted_dfs).filter(col("text").rlike(r"[-/]\d{4}"))
    parsed_dates = with_parsed_columns(
        year_last_dates, "text", {"day_first": TIME, "month_first": MONTH_FIRST_TIME}
    ).selectExpr(
        "table_name",
        "column_name",
        "IF(is_month_first, month_first, day_first) AS taken",
        "IF(is_month_first, day_first, month_first) AS other",
        f"IF(is_month_first, {MONTH_FIRST_TIME.sql('record_updated_at')}, {TIME.sql('record_updated_at')}) AS written",
        "abs(datediff(taken, other)) AS shift_days",
        "abs(datediff(written, other)) < abs(datediff(written, taken)) AS is_misread",
    )
    placeholders = create_literal_df(
        parsed_dates.sparkSession, column_keys, "table_name string, column_name string"
    )
    return (
        union_all([placeholders, parsed_dates])
        .groupBy(placeholders.columns)
        .agg(
            expr("count_if(shift_days > 0) AS ambiguous_rows"),
            expr("count_if(is_misread) AS likely_misread_rows"),
            expr("bigint(max(shift_days) FILTER (WHERE is_misread)) AS max_shift_days"),
        )
    )
