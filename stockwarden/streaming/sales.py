"""Streaming daily demand from order-line updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date

from stockwarden.incremental.merge import (
    upsert_totals,
    split_by_changed_keys,
    upsert_latest,
)
from stockwarden.mart.facts import with_product_version
from stockwarden.operators.frames import materialize
from stockwarden.operators.joins import histories_are_short
from stockwarden.operators.latest import keep_latest
from stockwarden.operators.quarantine import valid_rows
from stockwarden.staging.orders import SALES_KEY, clean_sales
from stockwarden.streaming.live import StreamingTable


def stream_daily_sales(
    raw: DataFrame, products: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingTable:
    """Maintain ``daily_sales`` per product version in the static ``products`` dimension.

    The latest record of every order line is stored. Each batch retracts its lines' previous contributions
    and adds their new ones, which also handles a line that changes its day or SKU or becomes
    invalid. The totals are committed first, so that a replay still finds the previous records.
    """
    sink = StreamingTable(raw.sparkSession, output_dir, "daily_sales", interval)
    order_lines = sink.state_table("order_lines")
    short_histories = histories_are_short(products, ["sku_id"])

    def process_batch(batch: DataFrame, label: str) -> None:
        updates = materialize(clean_sales(batch), "batch")
        existing_keys, files = order_lines.locate(updates.select(*SALES_KEY), even=True)
        split = (
            split_by_changed_keys(order_lines.read(files), existing_keys, SALES_KEY)
            if files
            else None
        )
        before = split.concerned if split else updates.limit(0)
        deltas = materialize(
            _daily_sales_deltas(before, updates, products, short_histories), "totals"
        )
        upsert_totals(
            sink.table,
            deltas,
            ["sale_date", "product_sk"],
            label,
            keep="order_lines > 0",
        )
        upsert_latest(order_lines, updates, SALES_KEY, label, files=files, sifted=split)

    return sink.feed(raw, process_batch)


def _daily_sales_deltas(
    before: DataFrame, updates: DataFrame, products: DataFrame, short_histories: bool
) -> DataFrame:
    """Compute the change in each product's daily order lines and units, given the lines' previous records.

    A line in ``before`` with no update is retracted and added again, for a net delta of zero.
    """

    def with_sign(lines: DataFrame, sign: int) -> DataFrame:
        return valid_rows(lines).selectExpr(
            "sku_id", "order_timestamp", "fulfilled_qty", f"{sign} AS sign"
        )

    after = keep_latest(before.unionByName(updates), SALES_KEY)
    signed_lines = with_sign(before, -1).union(with_sign(after, 1))
    return (
        with_product_version(
            signed_lines, products, "order_timestamp", updates, short_histories
        )
        .groupBy("product_sk", to_date("order_timestamp").alias("sale_date"))
        .agg(
            F.sum("sign").alias("order_lines"),
            expr("sum(sign * fulfilled_qty) AS units"),
        )
    )
