"""The supplier, warehouse and product dimensions."""

from pyspark.sql import DataFrame

from stockwarden.functions.keys import version_surrogate_key
from stockwarden.operators.history import with_next_start
from stockwarden.operators.quarantine import valid_rows


def dim_supplier(suppliers: DataFrame) -> DataFrame:
    """Select the attributes of valid suppliers, keeping duplicates."""
    return valid_rows(suppliers).select(
        "supplier_id", "supplier_name", "country", "timezone", "status"
    )


def dim_warehouse(warehouses: DataFrame) -> DataFrame:
    """Select the attributes of valid warehouses, keeping inactive warehouses and duplicates."""
    return valid_rows(warehouses).select(
        "warehouse_id",
        "warehouse_name",
        "region",
        "timezone",
        "capacity_units",
        "active_flag",
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Return one row per product version, with a surrogate key derived from ``sku_id`` and ``effective_from``."""
    return valid_rows(products).select(
        version_surrogate_key("sku_id", "effective_from").alias("product_sk"),
        "sku_id",
        "category",
        "brand",
        "pack_size",
        "product_status",
        "effective_from",
        "effective_to",
        "is_current",
    )


def close_version_gaps(products: DataFrame) -> DataFrame:
    """End each dated product version at the start of the next, and record the type of change in ``repair``.

    A SKU's latest version keeps its end date, or becomes open-ended if that date precedes its start.
    """
    versions = with_next_start(
        products.filter("effective_from IS NOT NULL"), ["sku_id"], "next_from"
    ).selectExpr(
        "*",
        "coalesce(next_from, IF(effective_to < effective_from, NULL, effective_to)) AS valid_to",
    )
    return versions.selectExpr(
        "product_sk",
        "sku_id",
        "effective_from AS valid_from",
        "valid_to",
        """CASE WHEN valid_to <=> effective_to THEN 'NONE'
                WHEN effective_to IS NULL THEN 'CLOSED'
                WHEN valid_to IS NULL THEN 'OPENED'
                ELSE 'EXTENDED' END AS repair""",
    )
