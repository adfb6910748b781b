"""Shipment tracking and carrier performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx

from stockwarden.functions.measures import month_start
from stockwarden.operators.quarantine import valid_rows

# Maps each milestone column to the exact event name reported by carriers.
MILESTONES = {
    "confirmed_at": "PO_CONFIRMED",
    "handover_at": "SUPPLIER_HANDOVER",
    "customs_hold_at": "CUSTOMS_HOLD",
    "customs_cleared_at": "CUSTOMS_CLEARED",
    "arrived_at": "DESTINATION_ARRIVAL",
    "docked_at": "DOCK_RECEIVED",
}


def milestone_time(column: str) -> str:
    """Return the SQL aggregate for the latest event timestamp of a ``MILESTONES`` column."""
    return f"max(IF(event_name = '{MILESTONES[column]}', event_timestamp, NULL))"


def milestones(telemetry: DataFrame) -> DataFrame:
    """Pivot telemetry to one row per tracking ID with milestone timestamps, durations and an exception count."""
    pivoted = (
        telemetry.filter("tracking_id != ''")
        .groupBy("tracking_id")
        .agg(
            *(expr(f"{milestone_time(column)} AS {column}") for column in MILESTONES),
            expr("count_if(exception_code NOT IN ('', 'NONE')) AS exceptions"),
        )
    )
    return pivoted.selectExpr(
        "tracking_id",
        *MILESTONES,
        "unix_seconds(docked_at) - unix_seconds(handover_at) AS transit_seconds",
        "unix_seconds(customs_cleared_at) - unix_seconds(customs_hold_at) AS customs_seconds",
        "exceptions",
    )


def trips(latest_shipments: DataFrame, shipment_milestones: DataFrame) -> DataFrame:
    """Aggregate valid shipments to one row per carrier and tracking ID, and left join their ``milestones``."""
    trip_dates = (
        valid_rows(latest_shipments)
        .groupBy("carrier_id", "tracking_id")
        .agg(
            F.max("ship_date").alias("ship_date"),
            F.max("expected_arrival_date").alias("expected_at"),
        )
    )
    return trip_dates.join(shipment_milestones, "tracking_id", "left")


def build_scorecard(carrier_trips: DataFrame) -> DataFrame:
    """Aggregate deliveries, late arrivals, customs holds and transit time by carrier and ship month."""
    late_count = "count_if(to_date(docked_at) > to_date(expected_at))"
    return carrier_trips.groupBy(
        "carrier_id", month_start("ship_date").alias("ship_month")
    ).agg(
        count("*").alias("trips"),
        count("docked_at").alias("delivered"),
        expr(f"{late_count} AS late"),
        count("customs_hold_at").alias("customs_holds"),
        expr(f"try_divide({late_count}, count(docked_at)) AS late_share"),
        expr("avg(transit_seconds) / 3600 AS mean_transit_hours"),
    )


def compute_transit_quantiles(
    carrier_trips: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate p50, p90 and p99 transit times, with a relative rank error of at most 1 / ``accuracy``."""
    groups = (
        carrier_trips.filter("transit_seconds IS NOT NULL")
        .rollup("carrier_id")
        .agg(
            count("*").alias("trips"),
            percentile_approx("transit_seconds", [0.5, 0.9, 0.99], accuracy).alias(
                "quantiles"
            ),
        )
    )
    return groups.selectExpr(
        "IF(carrier_id IS NULL, 'ALL', 'CARRIER') AS scope",
        "carrier_id",
        "trips",
        "quantiles[0] AS p50_seconds",
        "quantiles[1] AS p90_seconds",
        "quantiles[2] AS p99_seconds",
    )
