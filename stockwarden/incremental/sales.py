"""Apply late-arriving updates to stored order lines and sales facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockwarden.incremental.merge import replace_by_key, upsert_latest
from stockwarden.mart.facts import build_product_fact
from stockwarden.operators.frames import materialize, temporary_scratch
from stockwarden.operators.joins import semi_join
from stockwarden.plans.build import Build
from stockwarden.sources.feeds import validate_feed_schema
from stockwarden.sources.tables import StoredTable
from stockwarden.staging.orders import SALES_KEY, clean_sales


def upsert_sales(raw: DataFrame, output_dir: str, delivery: str) -> DataFrame:
    """Clean one delivery, upsert it into the stored ``clean_sales`` and return the updated table.

    A late-arriving older update is ignored, and a newer invalid one replaces a valid row, so the result
    always matches cleaning all deliveries at once, regardless of arrival order. Downstream tables are
    left stale, and reports recompute them; ``apply_delivery`` updates them too.
    """
    table = StoredTable(raw.sparkSession, output_dir, "clean_sales")
    if delivery not in table.labels():
        order_lines = clean_sales(
            validate_feed_schema(raw, "sales"),
            Build(raw.sparkSession, output_dir).money(),
        )
        with temporary_scratch(raw.sparkSession):
            upsert_latest(
                table, materialize(order_lines, "delivery"), SALES_KEY, delivery
            )
    return table.read()


def write_sales_fact(
    sales: DataFrame, products: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return ``fact_sales``, built from the cleaned ``sales`` and the current product dimension."""
    fact = StoredTable(sales.sparkSession, output_dir, "fact_sales")
    fact.replace(build_product_fact(sales, products, "sales"))
    return fact.read()


def restate_sales(
    sales: DataFrame,
    old_products: DataFrame,
    new_products: DataFrame,
    output_dir: str,
    correction: str,
) -> DataFrame:
    """Restate the stored ``fact_sales`` for the cleaned ``sales`` after the product dimension has changed.

    Only order lines for SKUs whose effective periods changed are rejoined. The change log of removed and
    added rows is stored as ``fact_sales_changes`` and returned. It is written before the fact table is
    modified, so an interrupted correction can be retried without losing its log.
    """
    fact = StoredTable(sales.sparkSession, output_dir, "fact_sales")
    change_log = StoredTable(sales.sparkSession, output_dir, "fact_sales_changes")
    changed_versions = _symmetric_difference(
        old_products, new_products, ["sku_id", "effective_from", "effective_to"]
    )
    with temporary_scratch(sales.sparkSession):
        affected_lines = semi_join(
            sales, materialize(changed_versions.select("sku_id"), "skus")
        )
        restated = materialize(
            build_product_fact(affected_lines, new_products, "sales"), "rematched"
        )
        if correction not in change_log.labels():
            existing = fact.rows_with(restated.select(*SALES_KEY))
            changes = _symmetric_difference(
                existing, restated, [*SALES_KEY, "product_sk", "fulfilled_qty"]
            )
            change_log.append(
                changes.withColumn("correction", lit(correction)), correction
            )
        changes = change_log.read().filter(col("correction") == correction)
        if correction not in fact.labels():
            changed_keys = changes.select(*SALES_KEY)
            replace_by_key(
                fact, changed_keys, semi_join(restated, changed_keys), correction
            )
    return changes.select(*SALES_KEY, "product_sk", "change_type", "fulfilled_qty")


def _symmetric_difference(
    old: DataFrame, new: DataFrame, columns: list[str]
) -> DataFrame:
    """Return rows found in only one input, marked ADDED or REMOVED. Each input must be unique on ``columns``."""
    combined = old.selectExpr(*columns, "-1 AS side").unionByName(
        new.selectExpr(*columns, "1 AS side")
    )
    unmatched = (
        combined.groupBy(*columns).agg(F.sum("side").alias("side")).filter("side != 0")
    )
    return unmatched.selectExpr(
        *columns, "IF(side > 0, 'ADDED', 'REMOVED') AS change_type"
    )
