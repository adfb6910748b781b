"""Supplier performance metrics and late shipment prediction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    to_date,
)

from stockwarden.functions.measures import days_between, global_aggregate
from stockwarden.operators.joins import lookup_join
from stockwarden.purchasing.orders import order_headers

# Maps each scorecard column to the fulfillment statuses it counts.
_OUTCOMES_BY_COUNT_COLUMN = {
    "open_lines": ("PENDING_SHIPMENT", "IN_TRANSIT"),
    "short_lines": ("SHORT_SHIPPED",),
    "supplier_late_lines": ("SUPPLIER_LATE",),
    "carrier_late_lines": ("CARRIER_LATE",),
    "on_time_lines": ("ON_TIME",),
}

# Minimum and maximum prior strength, in equivalent orders, to avoid extreme estimates from small samples.
_PRIOR_STRENGTH_BOUNDS = (3, 30)


def build_scorecard(outcomes: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Aggregate order line outcomes per supplier, excluding cancelled lines."""
    supplier_names = suppliers.groupBy("supplier_id").agg(
        F.min("supplier_name").alias("supplier_name")
    )
    status = col("fulfillment_status")
    counts = (
        outcomes.filter("status != 'CANCELLED'")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("order_lines"),
            *(
                count_if(status.isin(*statuses)).alias(name)
                for name, statuses in _OUTCOMES_BY_COUNT_COLUMN.items()
            ),
            avg("supplier_delay_days").alias("mean_supplier_delay_days"),
        )
    )
    return counts.join(supplier_names, "supplier_id", "left").selectExpr(
        "supplier_id",
        "supplier_name",
        "order_lines",
        *_OUTCOMES_BY_COUNT_COLUMN,
        "try_divide(on_time_lines, order_lines - open_lines) AS on_time_share",
        "mean_supplier_delay_days",
    )


def labelled_orders(purchase_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return one row per order with a ``was_late`` label, which is null until the order ships."""
    orders = order_headers(purchase_orders)
    handovers = shipments.groupBy("po_id").agg(
        F.max("supplier_handover_date").alias("handed_over_at")
    )
    was_late = days_between("supplier_promised_ship_date", "handed_over_at") > 0
    return orders.join(handovers, "po_id", "left").select(
        "po_id", "supplier_id", "po_date", was_late.alias("was_late")
    )


def predict_late_probabilities(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on the ``labelled_orders`` placed before ``cutoff`` and score those placed on or after it.

    Uses a beta-binomial model with a prior fitted by the method of moments: the higher the
    between-supplier variance, the less each supplier's late rate shrinks towards the global rate.
    Suppliers with no history get the global rate.
    """
    is_before_cutoff = to_date("po_date") < lit(cutoff)
    supplier_stats = (
        orders.filter(is_before_cutoff & isnotnull("was_late"))
        .groupBy("supplier_id")
        .agg(
            count("*").cast("double").alias("shipped"),
            count_if("was_late").cast("double").alias("late"),
        )
    )
    rate = "((coalesce(sum(late), 0) + 1) / (coalesce(sum(shipped), 0) + 2))"
    chi_squared = f"(sum(late * late / shipped) - power(sum(late), 2) / sum(shipped)) / ({rate} * (1 - {rate}))"
    degrees_of_freedom = "(count(*) - 1)"
    sample_size_factor = (
        f"(sum(shipped) - sum(shipped * shipped) / sum(shipped) - {degrees_of_freedom})"
    )
    weight = f"{sample_size_factor} / greatest({chi_squared} - {degrees_of_freedom}, 1e-9) - 1"
    bounded_weight = f"least(greatest({weight}, {_PRIOR_STRENGTH_BOUNDS[0]}), {_PRIOR_STRENGTH_BOUNDS[1]})"
    prior = global_aggregate(
        supplier_stats, expr(f"struct({rate} AS rate, {bounded_weight} AS weight)")
    )
    orders_to_score = lookup_join(
        orders.filter(~is_before_cutoff),
        supplier_stats,
        ["supplier_id"],
        spread_by=["po_id"],
    )
    return orders_to_score.withColumn("prior", prior).selectExpr(
        "po_id",
        "supplier_id",
        "was_late",
        """(coalesce(late, 0) + prior.weight * prior.rate) / (coalesce(shipped, 0) + prior.weight)
           AS late_probability""",
    )
