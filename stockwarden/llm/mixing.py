"""Sample a corpus to match target token shares across several columns, such as source, language and topic.

Documents are aggregated into cells, one per combination of levels. Iterative proportional fitting
(Deming and Stephan, 1940) rakes the cell weights until every marginal meets its target, and each
document is then sampled with its cell's probability. Levels and cells stay in DataFrames, so their
cardinality is unbounded. Documents are shuffled only if the cell table is too large to broadcast.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from stockwarden.operators.frames import create_literal_df, materialize, union_all

_SWEEPS_PER_CHECK = 4
# Cap weights, which diverge when a target is infeasible. Any weight of 1 or more selects the whole cell.
_MAX_WEIGHT = 1e9

# Relative weights by level. The ``None`` key covers null and all unlisted levels.
Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class TemperedTarget:
    """Temperature-scaled targets that flatten the corpus shares by raising them to an ``exponent`` between 0 and 1.

    A level's weight is capped at ``max_boost`` times its share. Every level, including null, has its own target.
    """

    exponent: float
    max_boost: float = 1.5

    def weights(self, token_counts: Weights) -> Weights:
        """Return the target weight of each level, given its token count."""
        total = sum(token_counts.values())
        shares = {
            level: count / total for level, count in token_counts.items() if count
        }
        scale = sum(share**self.exponent for share in shares.values())
        return {
            level: min(share**self.exponent / scale, self.max_boost * share)
            for level, share in shares.items()
        }

    def weigh(self, levels: DataFrame, total: float) -> DataFrame:
        """Add a ``weight`` column, computed as in ``weights``. ``tokens`` must be positive and sum to ``total``."""
        share = try_divide("tokens", lit(total))
        scale = levels.agg(F.sum(share**self.exponent)).first()[0] or 1.0
        return levels.withColumn(
            "weight", least(share**self.exponent / scale, self.max_boost * share)
        )


def sample_training_mix(
    docs: DataFrame,
    targets: Mapping[str, Weights | TemperedTarget],
    keep_share: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 60,
) -> DataFrame:
    """Sample without replacement, adding each document's ``probability`` and a ``selected`` flag.

    ``docs`` must have ``doc_id``, ``n_tokens`` and the columns in ``targets``, and is scanned twice.
    In expectation, the sample holds ``keep_share`` of all tokens, or fewer if a level is too small to
    meet its share, with every marginal within a relative ``tolerance`` of its target. If the targets
    conflict, a warning is issued and the first column takes precedence.

    Levels without a weight are never selected, and the weights of absent levels are redistributed. Null
    or negative token counts are treated as 0. Sampling hashes the seed, id and token count, so it is the same
    across runs and duplicate rows. Other columns pass through unless they share a name with an output column.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "Need targets for at least one column, and a share of tokens above 0 and up to 1"
        )
    cell_key = array(*(_level(name, target) for name, target in targets.items())).alias(
        "_cell"
    )
    token_sum = F.sum(greatest("n_tokens", lit(0))).alias("tokens")
    cells = materialize(docs.groupBy(cell_key).agg(token_sum), "token_counts")

    total = cells.agg(F.sum("tokens")).first()[0] or 0
    marginals = [
        _compute_marginal(cells, axis, target, total)
        for axis, target in enumerate(targets.values())
    ]
    budget = min(
        keep_share * total, *(marginal.largest_budget for marginal in marginals)
    )
    for axis, marginal in enumerate(marginals):
        target_tokens = marginal.shares.select(
            "level", (col("share") * budget).alias(f"goal_{axis}")
        )
        cells = _join_levels(cells, axis, target_tokens)
    cells = materialize(
        cells.fillna(0.0).withColumn("weight", lit(keep_share).cast("double")), "cells"
    )

    raked = _rake(cells, len(marginals), tolerance, max_sweeps)
    probabilities = raked.select(
        "_cell", least("weight", lit(1.0)).alias("probability")
    )
    keyed_docs = docs.drop("_cell", "probability").select("*", cell_key)
    uniform_draw = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "n_tokens"), 11
    ) / float(1 << 53)
    weighted_docs = keyed_docs.join(probabilities, "_cell", "left").drop("_cell")
    return weighted_docs.withColumn("selected", uniform_draw < col("probability"))


@dataclass(frozen=True)
class _Marginal:
    """The target ``share`` of each ``level`` of one column, and the largest token budget feasible for all levels."""

    shares: DataFrame
    largest_budget: float


def _level(column: str, target: Weights | TemperedTarget) -> Column:
    value = col(column).cast("string")
    if isinstance(target, TemperedTarget):
        return value
    return when(value.isin([level for level in target if level is not None]), value)


def _compute_marginal(
    cells: DataFrame, axis: int, target: Weights | TemperedTarget, total: float
) -> _Marginal:
    """Compute the target marginal for one axis. Only global aggregates are collected to the driver."""
    levels = (
        cells.groupBy(col("_cell")[axis].alias("level"))
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    if isinstance(target, TemperedTarget):
        weighted = target.weigh(levels, total)
    else:
        target_weights = create_literal_df(
            cells.sparkSession, target.items(), "name string, weight double"
        )
        weighted = levels.join(broadcast(target_weights), expr("level <=> name"))
    active = weighted.filter("weight > 0")
    weight_sum, min_ratio = (
        active.agg(F.sum("weight"), expr("min(tokens / weight)")).fillna(0.0).first()
    )
    return _Marginal(
        active.select("level", try_divide("weight", lit(weight_sum)).alias("share")),
        weight_sum * min_ratio,
    )


def _join_levels(cells: DataFrame, axis: int, levels: DataFrame) -> DataFrame:
    return cells.join(levels, col("_cell")[axis].eqNullSafe(col("level")), "left").drop(
        "level"
    )


def _rake(
    cells: DataFrame, num_axes: int, tolerance: float, max_sweeps: int
) -> DataFrame:
    """Scale the weights to each marginal in turn, capping each cell's contribution at its token count."""

    def sum_by_level(cells: DataFrame, axis: int) -> DataFrame:
        aggs = F.max(f"goal_{axis}").alias("goal"), expr(
            "sum(tokens * least(weight, 1)) AS expected"
        )
        return cells.groupBy(col("_cell")[axis].alias("level")).agg(*aggs)

    scaled = least(
        col("weight") * coalesce(try_divide("goal", "expected"), lit(0.0)),
        lit(_MAX_WEIGHT),
    )
    rel_error = expr("try_divide(abs(expected - goal), goal)")
    for _ in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        for axis in [*reversed(range(num_axes))] * _SWEEPS_PER_CHECK:
            # Each step reads the cells twice, so materialize them to keep the query plan from doubling every time.
            joined = _join_levels(cells, axis, sum_by_level(cells, axis))
            cells = materialize(
                joined.withColumn("weight", scaled).drop("goal", "expected"), "cells"
            )
        max_error = (
            union_all(sum_by_level(cells, axis) for axis in range(num_axes))
            .agg(F.max(rel_error))
            .first()[0]
        )
        if (max_error or 0) <= tolerance:
            return cells
    warnings.warn(
        f"The targets were not met in {max_sweeps} sweeps; they may contradict each other",
        stacklevel=3,
    )
    return cells
