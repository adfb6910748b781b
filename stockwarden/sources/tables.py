"""Parquet tables with atomic full and partial overwrites."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import StructType

from stockwarden.operators.frames import materialize
from stockwarden.operators.joins import semi_join
from stockwarden.operators.ranges import in_key_ranges
from stockwarden.session import configure
from stockwarden.sources.files import Folder

# The partition value Spark uses for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DayFolders(NamedTuple):
    """A partition spec with one ``<name>=<day>`` directory per day of the timestamp column ``instant``."""

    name: str
    instant: str


@dataclass(frozen=True)
class Commit:
    """Metadata for one table snapshot.

    Attributes:
        paths: the snapshot's directories and individual files, relative to ``data``.
        labels: the labels of the last full overwrite and all later writes, oldest first.
        version: an identifier that changes whenever the data may have changed.
        changed_version: the base version of a partial update, if any.
        made_from: lineage, i.e. the input table versions and options used to compute the rows.
    """

    schema: dict = field(default_factory=dict)
    paths: list[str] = field(default_factory=list)
    labels: list[str] = field(default_factory=list)
    version: str = ""
    changed_version: str | None = None
    made_from: dict[str, str] = field(default_factory=dict)
    by_day: DayFolders | None = None


class StoredTable:
    """A single-writer table stored in its own directory.

    Each write goes to a new subdirectory of ``data`` and becomes visible once a manifest in
    ``commits`` lists the table's current paths. Readers never see an incomplete write, and an
    interrupted job leaves the previous snapshot intact. Files are never deleted.

    Each commit has a label, such as a delivery name, that lets a restarted job skip completed
    writes. A full overwrite clears earlier labels, since their rows no longer exist.
    A stream only replays its last micro-batch, so it does not need ``label_history``.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent_dir: str,
        name: str,
        label_history: bool = True,
    ):
        self.spark = configure(spark)
        self.path = f"{str(parent_dir).rstrip('/')}/{name}"
        self._label_history = label_history
        self._commits = Folder(spark, f"{self.path}/commits")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commits.has("0.json")

    def current(self) -> Commit:
        """Return the latest commit, or an empty commit before the first write."""
        return self._latest()[1]

    def labels(self) -> list[str]:
        """Return the labels of the writes included in the current snapshot, oldest first."""
        return self.current().labels

    def read(self, files: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to a subset of ``files()``."""
        commit = self._finished()
        return self._scan(commit, commit.paths if files is None else files)

    def read_since(self, start_date: Column) -> DataFrame:
        """Read from ``start_date`` onward using partition pruning. An unpartitioned table is read in full."""
        commit = self._finished()
        if commit.by_day is None:
            return self.read()
        data_dir = f"{self.path}/data"
        partition_col = commit.by_day.name
        schema = (
            StructType.fromJson(commit.schema)
            .add("write", "string")
            .add(partition_col, "date")
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", data_dir)
            .parquet(*(f"{data_dir}/{p}" for p in commit.paths))
        )
        return df.filter(col(partition_col) >= start_date).drop("write", partition_col)

    def last_day(self) -> Column:
        """Return the latest partition date as a literal, or ``date.min`` if there is none."""
        days = {_parse_partition_day(path) for path in self.files()} - {
            None,
            _NULL_PARTITION,
        }
        return lit(max(days, default=date.min.isoformat())).cast("date")

    def rows_with(self, keys: DataFrame, even: bool = False) -> DataFrame:
        """Return rows matching ``keys`` via ``semi_join``, using Parquet statistics to skip files outside the key ranges."""
        return semi_join(self.read().filter(in_key_ranges(keys)), keys, even)

    def files(self) -> set[str]:
        """Return the data files in the current snapshot."""
        return {file for path in self.current().paths for file in self._files_in(path)}

    def files_holding(self, keys: DataFrame, even: bool = False) -> set[str]:
        """Return the data files containing any of the keys. Only key columns within the key ranges are read."""
        return _collect_file_paths(self._places(keys, even)) if self.exists() else set()

    def locate(self, keys: DataFrame, even: bool = False) -> tuple[DataFrame, set[str]]:
        """Return the keys that already exist in the table and the files containing them, using a single scan."""
        if not self.exists():
            return keys.limit(0), set()
        key_locations = materialize(self._places(keys, even), "places")
        return key_locations.select(*keys.columns), _collect_file_paths(key_locations)

    def files_of_days(self, days: Iterable[date | None]) -> set[str]:
        """Return the data files in the given date partitions, plus unpartitioned files, which may contain any date."""
        partition_values = {None, *(str(day or _NULL_PARTITION) for day in days)}
        return {
            path
            for path in self.files()
            if _parse_partition_day(path) in partition_values
        }

    def replace(
        self,
        rows: DataFrame,
        label: str = "",
        files: Collection[str] | None = None,
        by_day: DayFolders | None = None,
        made_from: Mapping[str, str] | None = None,
    ) -> list[str]:
        """Overwrite the table, or a subset of its ``files()``, and return the new paths for use with ``read``.

        A partial overwrite inherits the table's partitioning and ``made_from`` lineage unless overridden.
        Raises ``FileExistsError`` if another job commits during the write.
        """
        commit_number, previous = self._latest()
        if files is None:
            previous = Commit()
        by_day = by_day or previous.by_day
        write_dir = self._write(rows, by_day)
        commit = Commit(
            schema=rows.schema.jsonValue(),
            paths=[*self._without(previous.paths, set(files or ())), write_dir],
            labels=[*previous.labels, label] if self._label_history else [label],
            version=write_dir,
            changed_version=previous.version or None,
            made_from=dict(previous.made_from if made_from is None else made_from),
            by_day=by_day,
        )
        self._commit(commit_number, commit)
        return [write_dir]

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows to the table, skipping the write if a non-empty ``label`` has already been committed."""
        if not label or label not in self.labels():
            self.replace(rows, label, files=())

    def compact(self, *key_cols: str) -> None:
        """Compact small files by date partition, or by key range if unpartitioned. The version is unchanged."""
        commit_number, commit = self._latest()
        df = self.read()
        if commit.by_day is None:
            df = df.repartitionByRange(*key_cols) if key_cols else df.hint("rebalance")
        self._commit(
            commit_number, replace(commit, paths=[self._write(df, commit.by_day)])
        )

    def unused_folders(self) -> list[str]:
        """List data directories the current snapshot does not reference, for a retention job to delete between writes."""
        referenced_dirs = {path.partition("/")[0] for path in self.current().paths}
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in Folder(self.spark, data_dir).names()
            if name not in referenced_dirs
        ]

    def publish_view(self, view_name: str) -> None:
        """Create or replace a persistent catalog view of the current snapshot for SQL clients and dashboards."""
        commit, files = self._finished(), self.files()
        fields = StructType.fromJson(commit.schema).fields
        if files:
            pattern = (
                commit.paths[0]
                if len(commit.paths) == 1
                else "{" + ",".join(sorted(files)) + "}"
            )
            query = f"SELECT {', '.join(f'`{f.name}`' for f in fields)} FROM parquet.`{self.path}/data/{pattern}`"
        else:
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in fields
            )
            query = f"SELECT {', '.join(null_exprs)} LIMIT 0"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def _write(self, rows: DataFrame, by_day: DayFolders | None) -> str:
        # Use a Hive-style name so Spark can discover date partitions from multiple writes under one base path.
        write_dir = f"write={uuid.uuid4().hex}"
        writer = rows.write
        if by_day is not None:
            # Rebalancing coalesces a small date partition into one file and splits a large one across tasks.
            rebalanced_df = rows.withColumn(by_day.name, to_date(by_day.instant)).hint(
                "rebalance", by_day.name
            )
            writer = rebalanced_df.write.partitionBy(by_day.name)
        writer.parquet(f"{self.path}/data/{write_dir}")
        return write_dir

    def _scan(self, commit: Commit, paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        return reader.parquet(
            *(f"{self.path}/data/{path}" for path in paths), recursiveFileLookup=True
        )

    def _places(self, keys: DataFrame, even: bool) -> DataFrame:
        """Return the key columns and ``file_path`` of every row matching ``keys``."""
        df = self.read().select(*keys.columns, "_metadata.file_path")
        return semi_join(df.filter(in_key_ranges(keys)), keys, even)

    def _files_in(self, path: str) -> list[str]:
        if path.endswith(".parquet"):
            return [path]
        return [
            _relative_data_path(file)
            for file in Folder(self.spark, f"{self.path}/data/{path}").matching(
                "{*,*/*}.parquet"
            )
        ]

    def _without(self, paths: list[str], files: set[str]) -> list[str]:
        """Exclude ``files`` from ``paths``, expanding a directory into its files only if it contains an excluded one."""
        affected_dirs = {file.partition("/")[0] for file in files}
        expanded_paths = (
            file
            for path in paths
            for file in (self._files_in(path) if path in affected_dirs else [path])
        )
        return [path for path in expanded_paths if path not in files]

    def _commit(self, commit_number: int, commit: Commit) -> None:
        self._commits.create_text(f"{commit_number}.json", json.dumps(asdict(commit)))

    def _finished(self) -> Commit:
        commit_count, commit = self._latest()
        if not commit_count:
            raise FileNotFoundError(f"No finished table at {self.path}")
        return commit

    def _latest(self) -> tuple[int, Commit]:
        """Return the commit count and the latest commit. Commit numbers are contiguous, allowing exponential search."""

        def is_unused(commit_number: int) -> bool:
            return not self._commits.has(f"{commit_number}.json")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        commit_count = bisect_left(range(upper_bound), True, key=is_unused)
        if not commit_count:
            return 0, Commit()
        commit = Commit(
            **json.loads(self._commits.read_text(f"{commit_count - 1}.json"))
        )
        return commit_count, replace(
            commit, by_day=commit.by_day and DayFolders(*commit.by_day)
        )


def list_stored_tables(spark: SparkSession, parent_dir: str) -> dict[str, StoredTable]:
    """Return the committed tables in a directory, keyed by name."""
    names = [
        name
        for name in Folder(spark, parent_dir).names()
        if not name.endswith(".parquet")
    ]
    return {
        name: table
        for name in names
        if (table := StoredTable(spark, parent_dir, name)).exists()
    }


def publish_views(spark: SparkSession, output_dir: str, database: str) -> DataFrame:
    """Publish each table in ``output_dir`` as a view of the same name in ``database``; return that database's views."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, table in list_stored_tables(spark, output_dir).items():
        table.publish_view(f"{database}.`{name}`")
    return spark.sql(f"SHOW VIEWS IN {database}").filter("NOT isTemporary")


def _collect_file_paths(key_locations: DataFrame) -> set[str]:
    return {
        _relative_data_path(unquote(row.file_path))
        for row in key_locations.select("file_path").distinct().collect()
    }


def _relative_data_path(path: str) -> str:
    return path.rpartition("/data/")[2]


def _parse_partition_day(file_path: str) -> str | None:
    """Return the date partition value from a file path, or None if the file is unpartitioned."""
    partition_dirs = file_path.split("/")[1:-1]
    return partition_dirs[0].partition("=")[2] if partition_dirs else None
