"""Reorder recommendations per warehouse and SKU under the agreed purchasing terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, struct, unix_micros

from stockwarden.forecasting.demand import HORIZON_DAYS
from stockwarden.functions.measures import global_aggregate, total
from stockwarden.inventory.ledger import STOCK_KEY
from stockwarden.operators.frames import union_all
from stockwarden.operators.quarantine import valid_rows

DEMAND_DAYS = 28

_TERMS = ("supplier_id", "lead_time_days", "moq", "reorder_point", "safety_stock")


def reorder_inputs(
    positions: DataFrame, policies: DataFrame, open_orders: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return terms, stock including open orders, and recent sales per counted warehouse-SKU pair with usable terms.

    ``today`` is the date of the latest stock count. The latest complete terms in effect at the start
    of that day apply, with ties broken by the lowest supplier id.
    """
    today = global_aggregate(positions, F.max("snapshot_day"))
    terms = (
        policies.dropna(subset=list(_TERMS))
        .withColumn("now", today.cast("timestamp"))
        .filter(
            "supplier_id != '' AND effective_from <= now AND (effective_to IS NULL OR now < effective_to)"
        )
        .groupBy(*STOCK_KEY)
        .agg(F.min(struct(-unix_micros("effective_from"), *_TERMS)).alias("terms"))
    )
    recent_sales = valid_rows(sales).filter(
        datediff(today, "order_timestamp").between(0, DEMAND_DAYS - 1)
    )
    totals = (
        union_all(
            [
                open_orders.select(*STOCK_KEY, "open_qty"),
                recent_sales.select(*STOCK_KEY, "fulfilled_qty"),
            ]
        )
        .groupBy(*STOCK_KEY)
        .agg(
            total("open_qty").alias("open_qty"),
            total("fulfilled_qty").alias("sold_28d"),
        )
    )
    joined = (
        positions.withColumn("today", today)
        .join(terms, list(STOCK_KEY))
        .join(totals, list(STOCK_KEY), "left")
    )
    return joined.selectExpr(
        *STOCK_KEY,
        "today",
        *(f"terms.{name} AS {name}" for name in _TERMS),
        "available_qty",
        "available_qty + coalesce(open_qty, 0) AS stock_position",
        "coalesce(sold_28d, 0) AS sold_28d",
    )


def recommend_orders(inputs: DataFrame) -> DataFrame:
    """Recommend today's order quantity per ``reorder_inputs`` row: zero above the reorder point, else at least the MOQ.

    An order covers lead-time demand plus safety stock. Quantities are scaled by ``DEMAND_DAYS`` and
    computed as whole numbers, so floating-point error cannot add a unit when rounding up.
    """
    scaled_safety_stock = f"floor(safety_stock) * {DEMAND_DAYS} + ceil(pmod(safety_stock, 1) * {DEMAND_DAYS})"
    scaled_target = (
        f"(CAST(sold_28d AS decimal(19)) * lead_time_days + {scaled_safety_stock})"
    )
    shortfall = f"ceil({scaled_target} / {DEMAND_DAYS}) - stock_position"
    return inputs.selectExpr(
        *STOCK_KEY,
        "supplier_id",
        "lead_time_days",
        "stock_position",
        "sold_28d",
        f"""IF(stock_position > reorder_point, 0, try_cast(greatest(0, ceil(moq), {shortfall}) AS bigint))
            AS reorder_qty""",
    )


def plan_orders(inputs: DataFrame) -> DataFrame:
    """Simulate each ``reorder_inputs`` row over the horizon, ordering whenever stock reaches the reorder point.

    Each day, deliveries arrive, demand is fulfilled from available stock, and at most one order is
    placed. Warehouse-SKU pairs are independent, so the simulation is an array ``aggregate`` within each row.

    The accumulator holds ``served``, the units fulfilled so far, and ``ordered``, the cumulative planned
    units by day. The quantity received is that cumulative total as of one lead time earlier.
    """
    simulation_inputs = inputs.selectExpr(
        "*",
        "greatest(sold_28d, 0) AS sold",
        f"int(least(greatest(lead_time_days, 1), {HORIZON_DAYS})) AS lead_days",
        "try_cast(floor(reorder_point) AS bigint) AS trigger_level",
        "try_cast(ceil(try_cast(reorder_point AS decimal(37,9)) + try_cast(safety_stock AS decimal(37,9))) AS bigint)"
        " AS target_level",
        "try_cast(greatest(ceil(moq), 1) AS bigint) AS least_order",
    )
    daily_demand = f"day * sold DIV {DEMAND_DAYS} - (day - 1) * sold DIV {DEMAND_DAYS}"
    served_qty = f"least(plan.served + {daily_demand}, stock_position + plan.ordered[greatest(day - lead_days, 0)])"
    position = f"(stock_position + plan.ordered[day - 1] - {served_qty})"
    order_qty = f"IF({position} <= trigger_level, greatest(least_order, target_level - {position}), 0)"
    planned = simulation_inputs.selectExpr(
        "*",
        f"""aggregate(
            sequence(1, {HORIZON_DAYS}),
            struct(0L AS served, array(0L) AS ordered),
            (plan, day) -> struct(
                {served_qty} AS served, array_append(plan.ordered, plan.ordered[day - 1] + {order_qty}) AS ordered)
        ) AS outcome""",
    )
    return planned.selectExpr(
        *STOCK_KEY,
        "size(array_distinct(outcome.ordered)) - 1L AS planned_orders",
        f"outcome.ordered[{HORIZON_DAYS}] AS planned_qty",
        """IF(planned_qty > 0, date_add(today, size(filter(outcome.ordered, units -> units = 0))), NULL)
           AS first_order_day""",
        f"{HORIZON_DAYS} * sold DIV {DEMAND_DAYS} - outcome.served AS lost_qty",
        f"stock_position + outcome.ordered[{HORIZON_DAYS} - lead_days] - outcome.served AS closing_qty",
    )
