"""Helpers to create, union and materialize DataFrames and estimate their size."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from stockwarden.session import scratch_dir
from stockwarden.sources.files import Folder

_materialized_paths: ContextVar[list[str]] = ContextVar("written_in_block")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame's source tables from plan statistics; very large if these are missing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's source tables fit within the session's broadcast threshold."""
    return (
        estimate_input_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of numbers and strings as a plan literal, so executors need no Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back to truncate its lineage."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    _materialized_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files ``materialize`` wrote in this context, so streaming jobs do not fill the disk."""
    paths: list[str] = []
    token = _materialized_paths.set(paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for path in paths:
            Folder(spark, path).remove()
