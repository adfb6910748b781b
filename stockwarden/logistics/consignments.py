"""Group purchase orders that are connected by shared shipments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stockwarden.operators.components import find_connected_components
from stockwarden.operators.frames import materialize
from stockwarden.operators.joins import lookup_join


def group_consignments(shipments: DataFrame) -> DataFrame:
    """Group orders that share shipments into connected components, each identified by its minimum ``po_id``.

    Each order is linked only to the leader (minimum ``po_id``) of each of its shipments, so a shipment with
    n orders produces n edges instead of n squared. Each shipment is also counted through its leader.
    """
    shipment_orders = shipments.select("shipment_id", "po_id").distinct()
    leaders = shipment_orders.groupBy("shipment_id").agg(F.min("po_id").alias("leader"))
    with_leaders = lookup_join(
        shipment_orders, leaders, ["shipment_id"], proxy=shipments
    )
    edges = materialize(with_leaders.select("po_id", "leader"), "links")
    components = find_connected_components(edges).withColumnRenamed("node", "po_id")
    orders = (
        edges.groupBy("po_id")
        .agg(expr("count_if(po_id = leader) AS trucks_led"))
        .join(components, "po_id", "left")
        .selectExpr("po_id", "coalesce(root, po_id) AS group_id", "trucks_led")
    )
    group_sizes = orders.groupBy("group_id").agg(
        count("*").alias("group_orders"), F.sum("trucks_led").alias("group_shipments")
    )
    return lookup_join(orders.drop("trucks_led"), group_sizes, ["group_id"])
