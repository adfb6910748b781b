"""Incrementally update the stored product dimension with new, corrected and backdated versions."""

from pyspark.sql import DataFrame

from stockwarden.incremental.merge import replace_by_key, upsert_latest
from stockwarden.mart.dimensions import dim_product
from stockwarden.operators.frames import materialize, temporary_scratch
from stockwarden.sources.feeds import validate_feed_schema
from stockwarden.sources.tables import StoredTable
from stockwarden.staging.master import (
    PRODUCT_VERSION_KEY,
    product_entries,
    repair_product_history,
)


def merge_product_versions(raw: DataFrame, output_dir: str, delivery: str) -> DataFrame:
    """Merge one delivery into the stored ``dim_product`` and return the updated table.

    History repair overwrites end dates and flags that a later delivery may need. The unrepaired
    entries are therefore stored in ``product_entries``, and the history of every affected SKU
    is rebuilt from that table. A full refresh also stores those entries.
    """
    entries = StoredTable(raw.sparkSession, output_dir, "product_entries")
    dimension = StoredTable(raw.sparkSession, output_dir, "dim_product")
    if dimension.exists() and not entries.exists():
        raise ValueError(
            f"{dimension.path} was not built by merging or by a full refresh, and lacks its entries."
        )
    with temporary_scratch(raw.sparkSession):
        new_entries = materialize(
            product_entries(validate_feed_schema(raw, "product_scd")), "delivery"
        )
        upsert_latest(entries, new_entries, PRODUCT_VERSION_KEY, delivery)
        if delivery not in dimension.labels():
            affected_skus = new_entries.select("sku_id")
            replace_by_key(
                dimension,
                affected_skus,
                dim_product(repair_product_history(entries.rows_with(affected_skus))),
                delivery,
            )
    return dimension.read()
