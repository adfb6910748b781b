"""Merge keyed changes into a stored table by rewriting only the files that contain those keys.

Changes and keys are read several times, so callers should materialize them if they are expensive to compute.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.operators.frames import estimate_input_bytes, materialize
from stockwarden.operators.joins import split_by_bloom_filter, anti_join
from stockwarden.operators.latest import RECENCY_COLUMNS, keep_latest
from stockwarden.sources.tables import StoredTable

# Minimum size ratio of stored rows to changes at which a second scan pays off by keeping most rows out of the shuffle.
_PREFILTER_RATIO = 4


class SplitRows(NamedTuple):
    """Stored rows split into those the changes may affect, which are cheap to re-read, and the unaffected rest."""

    concerned: DataFrame
    others: DataFrame


def split_by_changed_keys(
    existing: DataFrame, changes: DataFrame, key: Sequence[str | Column]
) -> SplitRows:
    """Split off and materialize rows with changed keys, plus Bloom filter false positives, without shuffling them."""
    candidates, unaffected = split_by_bloom_filter(existing, changes, key)
    return SplitRows(materialize(candidates, "concerned"), unaffected)


def merge(
    table: StoredTable,
    changes: DataFrame,
    key: Sequence[str],
    label: str,
    combine: Callable[[DataFrame], DataFrame],
    files: Collection[str] | None = None,
    sifted: SplitRows | None = None,
) -> list[str]:
    """Rewrite the affected files, once per ``label``, and return paths that now contain the changed keys.

    ``combine`` receives the union of stored rows and changes, and resolves each key. The changes should
    already be reduced per key. Its input is range-partitioned by key, so that later changes to recent
    documents do not rewrite older files. Pass ``files`` if they have already been looked up, and
    ``sifted`` if their rows have also been split.
    """
    if label in table.labels():
        return table.current().paths
    if files is None:
        files = table.files_holding(changes.select(*key), even=True)

    def repartition_and_combine(df: DataFrame) -> DataFrame:
        return combine(df.repartitionByRange(*key)).selectExpr(*changes.columns)

    merged = (
        merge_changes(table.read(files), changes, key, repartition_and_combine, sifted)
        if files
        else repartition_and_combine(changes)
    )
    return table.replace(merged, label, files)


def merge_changes(
    existing: DataFrame,
    changes: DataFrame,
    key: Sequence[str | Column],
    combine: Callable[[DataFrame], DataFrame],
    sifted: SplitRows | None = None,
) -> DataFrame:
    """Merge changes into rows already reduced per key. For small changes, unaffected rows bypass ``combine``."""
    if sifted is None and estimate_input_bytes(
        existing
    ) < _PREFILTER_RATIO * estimate_input_bytes(changes):
        return combine(existing.unionByName(changes))
    candidates, unaffected = sifted or split_by_changed_keys(existing, changes, key)
    return combine(candidates.unionByName(changes)).unionByName(unaffected)


def upsert_latest(
    table: StoredTable,
    changes: DataFrame,
    key: Sequence[str],
    label: str,
    recency_columns: Sequence[str] = RECENCY_COLUMNS,
    files: Collection[str] | None = None,
    sifted: SplitRows | None = None,
) -> list[str]:
    """Insert new keys, and update a stored row only if ``keep_latest`` ranks the incoming row higher."""
    return merge(
        table,
        changes,
        key,
        label,
        lambda df: keep_latest(df, key, recency_columns),
        files,
        sifted,
    )


def upsert_totals(
    table: StoredTable,
    changes: DataFrame,
    key: Sequence[str],
    label: str,
    latest: Sequence[str] = (),
    keep: str = "true",
) -> None:
    """Add the changes to the stored totals per key, taking the maximum instead for the ``latest`` columns.

    Rows that no longer satisfy the SQL predicate ``keep`` are dropped.
    """
    aggregates = [
        (F.max if name in latest else F.sum)(name).alias(name)
        for name in changes.columns
        if name not in key
    ]
    merge(
        table,
        changes,
        key,
        label,
        lambda df: df.groupBy(*key).agg(*aggregates).filter(keep),
    )


def replace_by_key(
    table: StoredTable,
    keys: DataFrame,
    replacements: DataFrame,
    label: str,
    input_versions: Mapping[str, str] | None = None,
    files: Collection[str] | None = None,
    assume_no_skew: bool = False,
) -> None:
    """Delete all stored rows matching ``keys`` and insert ``replacements``. Idempotent for those keys.

    Pass ``files`` if they have already been looked up. ``assume_no_skew`` is the same hint that ``semi_join`` takes.
    """
    if files is None:
        files = table.files_holding(keys, assume_no_skew)
    unaffected = (
        anti_join(table.read(files), keys, assume_no_skew)
        if files
        else replacements.limit(0)
    )
    table.replace(
        unaffected.unionByName(replacements), label, files, made_from=input_versions
    )
