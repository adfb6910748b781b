"""Test helpers for comparing results, inspecting query plans and simulating job failures."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stockwarden.session import settings
from stockwarden.sources.files import Folder


def run_sql(source_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("raw_*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps converted to naive UTC datetimes."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields)).to_pylist()


def sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples of the given columns (all by default), sorted ascending with nulls first."""
    rows = [
        tuple(record[name] for name in columns or record) for record in records(data)
    ]
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, including duplicates, ignoring row order and float rounding errors."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_row, expected_row in zip(sorted_tuples(actual), sorted_tuples(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on the same DataFrame, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.toArrow()
        return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


@contextmanager
def scanned_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list of the stored tables scanned by writes and collects in the block, with one entry per scan."""
    table_names: list[str] = []
    dataframe_cls = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = dataframe_cls.collect

    def record_scans(df: DataFrame) -> DataFrame:
        table_names.extend(
            re.findall(
                r"Location: [^\[]*\[[^,\]]*/(\w+)/data/write=", physical_plan(df)
            )
        )
        return df

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        record_scans(writer._df)
        original_write(writer, path)

    with (
        settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}),
        mock.patch.object(DataFrameWriter, "parquet", record_and_write),
        mock.patch.object(
            dataframe_cls, "collect", lambda df: original_collect(record_scans(df))
        ),
    ):
        yield table_names


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def interrupted(table: str, committed: bool = False) -> Iterator[None]:
    """Inject and expect a crash once the table is written: just before its commit, or just after if `committed`."""
    commit = Folder.create_text

    def fail_on_table(folder: Folder, name: str, text: str) -> None:
        is_target = folder.path.endswith(f"/{table}/commits")
        if committed or not is_target:
            commit(folder, name, text)
        if is_target:
            raise SimulatedCrash(f"interrupted at {table}")

    with mock.patch.object(Folder, "create_text", fail_on_table), pytest.raises(
        Exception, match="interrupted at"
    ):
        yield
