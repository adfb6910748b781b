"""Master data: product and purchasing policy SCD histories, suppliers, warehouses and exchange rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from stockwarden.functions.fields import (
    BOOLEAN,
    DECIMAL,
    IDENTIFIER,
    INTEGER,
    LOCAL_TIME,
    TEXT,
    TIME,
)
from stockwarden.operators.history import repair_scd_history
from stockwarden.operators.latest import keep_latest
from stockwarden.operators.quarantine import absent, blank, quarantine
from stockwarden.operators.typed import fail_on_unparseable, cast_columns
from stockwarden.staging.audit import AUDIT_TIME_RULES, audit_fields

_VALIDITY_FIELDS = {"effective_from": TIME, "effective_to": TIME, "is_current": BOOLEAN}

PRODUCT_VERSION_KEY = ("sku_id", "effective_from")

PRODUCT_FIELDS = {
    "sku_id": IDENTIFIER,
    "category": TEXT,
    "brand": TEXT,
    "pack_size": TEXT,
    "product_status": TEXT,
    **_VALIDITY_FIELDS,
    **audit_fields(LOCAL_TIME),
}

POLICY_KEY = ("supplier_id", "sku_id", "warehouse_id")
POLICY_VERSION_KEY = (*POLICY_KEY, "effective_from")

POLICY_FIELDS = {
    "supplier_id": IDENTIFIER,
    "sku_id": IDENTIFIER,
    "warehouse_id": TEXT,
    "lead_time_days": INTEGER,
    "moq": DECIMAL,
    "reorder_point": DECIMAL,
    "safety_stock": DECIMAL,
    "unit_cost_foreign": DECIMAL,
    "currency_code": TEXT,
    **_VALIDITY_FIELDS,
    **audit_fields(LOCAL_TIME),
}

SUPPLIER_FIELDS = {
    "supplier_id": IDENTIFIER,
    "supplier_name": IDENTIFIER,
    "country": IDENTIFIER,
    "timezone": TEXT,
    "status": TEXT,
    **audit_fields(),
}

# Supplier validation rules, keyed by exception reason; the first match is reported.
SUPPLIER_RULES = {"MISSING_SUPPLIER_ID": blank("supplier_id"), **AUDIT_TIME_RULES}

_STRICT_WAREHOUSE_FIELDS = {"capacity_units": INTEGER, "active_flag": BOOLEAN}

WAREHOUSE_FIELDS = {
    "warehouse_id": TEXT,
    "warehouse_name": TEXT,
    "region": TEXT,
    "timezone": TEXT,
    **_STRICT_WAREHOUSE_FIELDS,
    **audit_fields(),
}

# Warehouse validation rules, keyed by exception reason; the first match is reported.
WAREHOUSE_RULES = {
    "MISSING_WAREHOUSE_ID": blank("warehouse_id"),
    "MISSING_WAREHOUSE_NAME": blank("warehouse_name"),
}

RATE_FIELDS = {
    "rate_date": TIME,
    "base_currency": TEXT,
    "target_currency": TEXT,
    "exchange_rate": DECIMAL,
    **audit_fields(LOCAL_TIME),
}

# Exchange rate validation rules, keyed by exception reason; the first match is reported.
RATE_RULES = {
    "INVALID_OR_MISSING_RATE_DATE": absent("rate_date"),
    "MISSING_BASE_CURRENCY": blank("base_currency"),
    "MISSING_TARGET_CURRENCY": blank("target_currency"),
    "INVALID_OR_MISSING_EXCHANGE_RATE": absent("exchange_rate"),
    "MISSING_SOURCE_SYSTEM": blank("source_system"),
    **AUDIT_TIME_RULES,
}


def product_entries(raw_df: DataFrame) -> DataFrame:
    """Return the latest record for each product version, before SCD repair."""
    return keep_latest(cast_columns(raw_df, PRODUCT_FIELDS), PRODUCT_VERSION_KEY)


def repair_product_history(versions: DataFrame) -> DataFrame:
    """Repair each SKU's SCD history from ``product_entries``. Only records with a null SKU are invalid."""
    return repair_scd_history(versions, ["sku_id"]).withColumn(
        "is_valid_record", isnotnull("sku_id")
    )


def clean_product(raw_df: DataFrame) -> DataFrame:
    """Return the product history without superseded records, overlapping periods or stale current flags."""
    return repair_product_history(product_entries(raw_df))


def policy_entries(raw_df: DataFrame) -> DataFrame:
    """Return the latest record for each purchasing policy version, before SCD repair."""
    return keep_latest(cast_columns(raw_df, POLICY_FIELDS), POLICY_VERSION_KEY)


def repair_policy_history(versions: DataFrame) -> DataFrame:
    """Repair the SCD history from ``policy_entries`` per supplier, SKU and warehouse. No rows are quarantined."""
    return repair_scd_history(versions, POLICY_KEY)


def clean_suppliers(raw_df: DataFrame, require_name: bool = False) -> DataFrame:
    """Cast and validate suppliers, keeping duplicates. A missing name is allowed unless ``require_name`` is set."""
    name_rule = (
        {"MISSING_SUPPLIER_NAME": blank("supplier_name")} if require_name else {}
    )
    return quarantine(
        cast_columns(raw_df, SUPPLIER_FIELDS), {**SUPPLIER_RULES, **name_rule}
    )


def clean_warehouses(raw_df: DataFrame, empty_as_null: bool = False) -> DataFrame:
    """Cast and validate warehouses, keeping duplicates. An unparseable capacity or active flag fails the job.

    Set ``empty_as_null`` (e.g. for CSV input) to treat empty strings in those fields as null instead of failing.
    """
    if empty_as_null:
        raw_df = raw_df.replace(
            "", None, [f"{name}_raw" for name in _STRICT_WAREHOUSE_FIELDS]
        )
    checked_df = fail_on_unparseable(raw_df, _STRICT_WAREHOUSE_FIELDS)
    return quarantine(cast_columns(checked_df, WAREHOUSE_FIELDS), WAREHOUSE_RULES)


def clean_fx_rates(raw_df: DataFrame, places: int = 2) -> DataFrame:
    """Cast and validate all exchange rates, rounding them to ``places`` decimal places.

    Only nulls make a row invalid: a row with an empty code gets an exception reason but remains valid.
    """
    rates = cast_columns(raw_df, RATE_FIELDS).withColumn(
        "exchange_rate", F.round("exchange_rate", places).cast("double")
    )
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL" for name in RATE_FIELDS if name != "batch_id"
    )
    return quarantine(rates, RATE_RULES, valid=not_null_condition)
