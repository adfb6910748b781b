"""Inbound logistics jobs."""

from pyspark.sql import DataFrame, SparkSession

from stockwarden.logistics import carriers, consignments
from stockwarden.plans.build import Build


def shipment_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per tracked shipment with its milestones and its transit and customs durations."""
    return Build(spark, source_dir).shipment_milestones


def carrier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly deliveries, late arrivals, customs holds and transit time from each carrier's tracking data."""
    return carriers.build_scorecard(Build(spark, source_dir).carrier_trips)


def approx_transit_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate median and tail transit times per carrier and overall, for setting lead times."""
    return carriers.compute_transit_quantiles(Build(spark, source_dir).carrier_trips)


def consignment_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group purchase orders by shared shipments to avoid duplicate claims for the same delay."""
    return consignments.group_consignments(Build(spark, source_dir).fact_shipments)
