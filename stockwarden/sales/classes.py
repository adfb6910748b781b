"""ABC classification of SKUs by revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from stockwarden.operators.joins import lookup_join

# Cumulative revenue share cutoffs for classes A and B.
CLASS_THRESHOLDS = (0.8, 0.95)

# Logarithmic buckets about 0.1% wide, so roughly 44,000 buckets cover the whole bigint range.
_REVENUE_BUCKET_EXPR = "floor(ln(cents) * 1000)"


def sku_revenue(priced_lines: DataFrame) -> DataFrame:
    """Sum fulfilled revenue in ``cents`` per SKU from ``convert_to_home_currency`` output, keeping positive totals."""
    cents = expr("sum(floor(fulfilled_qty * unit_price_home * 100 + 0.5)) AS cents")
    return priced_lines.groupBy("sku_id").agg(cents).filter("cents > 0")


def abc_classes(revenue: DataFrame) -> DataFrame:
    """Assign each SKU an ABC class based on ``share_above``, the cumulative share of SKUs with higher revenue.

    A global running total over all SKUs would run in a single task. Instead, only bucket totals are
    accumulated globally, and the running total over distinct revenue values is computed per bucket.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    revenue_totals = (
        revenue.groupBy("cents")
        .agg(F.sum("cents").alias("held"))
        .withColumn("band", expr(_REVENUE_BUCKET_EXPR))
    )
    bucket_totals = revenue_totals.groupBy("band").agg(F.sum("held").alias("held"))
    offsets = bucket_totals.select(
        "band",
        F.sum("held")
        .over(Window.orderBy(desc("band")).rowsBetween(*preceding_frame))
        .alias("in_higher_bands"),
        F.sum("held").over(Window.partitionBy()).alias("in_all"),
    )
    bucket_running_total = F.sum("held").over(
        Window.partitionBy("band").orderBy(desc("cents")).rowsBetween(*preceding_frame)
    )
    running_totals = (
        revenue_totals.withColumn("in_same_band", bucket_running_total)
        .join(broadcast(offsets), "band")
        .fillna(0)
    )
    return lookup_join(revenue, running_totals, ["cents"]).selectExpr(
        "sku_id",
        "cents / 100 AS revenue_home",
        "cents / in_all AS revenue_share",
        "(in_higher_bands + in_same_band) / in_all AS share_above",
        f"""CASE WHEN share_above < {CLASS_THRESHOLDS[0]} THEN 'A'
                 WHEN share_above < {CLASS_THRESHOLDS[1]} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )
