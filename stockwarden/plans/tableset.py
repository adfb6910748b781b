"""A set of named tables, each defined once and evaluated lazily, materialized for reuse, or stored."""

import threading
from collections.abc import Callable, Mapping, Sequence
from contextvars import ContextVar
from typing import NamedTuple, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stockwarden.operators.frames import materialize
from stockwarden.plans.concurrency import run_concurrently
from stockwarden.session import configure, scratch_dir
from stockwarden.sources.feeds import validate_feed_schema, feed_basename, read_feed
from stockwarden.sources.files import Folder
from stockwarden.sources.tables import DayFolders, StoredTable

_inputs_read: ContextVar[dict[str, str]] = ContextVar("inputs_read")


class StaleTableError(ValueError):
    """A stored table's inputs or options have changed, and the raw feeds needed to rebuild it are missing."""


class Made(NamedTuple):
    """A DataFrame with its lineage (versions of upstream stored tables, raw files and options) and storage location."""

    rows: DataFrame
    inputs: Mapping[str, str]
    stored: StoredTable | None = None


def table(define: Callable[..., DataFrame]) -> property:
    """Declare a ``TableSet`` table named after the decorated method."""
    return property(
        lambda self: self.resolve(define.__name__, lambda: define(self)),
        doc=define.__doc__,
    )


def track_lineage(define: Callable[[], DataFrame]) -> Made:
    """Call ``define`` and record the inputs it reads from any ``TableSet``."""
    inputs: dict[str, str] = {}
    token = _inputs_read.set(inputs)
    try:
        return Made(define(), inputs)
    finally:
        _inputs_read.reset(token)


class TableSet:
    """Tables built from the feeds in ``source_dir``.

    A table is a lazy DataFrame unless it is passed to ``hold`` or ``store``. If ``source_dir`` has a
    stored table of the same name, that is read instead, so reports can run on an earlier build. Each
    stored table records the versions of its inputs and is ignored as stale once any of them changes.

    Stored tables are written to ``output_dir``, by default a new directory under ``spark.checkpoint.dir``.
    With a ``run_id``, a table that was stored under that id and is still up to date is not rebuilt.
    """

    DAY_FOLDERS: Mapping[str, DayFolders] = {}

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None = None,
        run_id: str = "",
    ):
        self.spark = configure(spark)
        self.source_dir = str(source_dir)
        self.output_dir = output_dir
        self.run_id = run_id
        self._source = Folder(spark, self.source_dir)
        self._source_entries = set(self._source.names())
        self._source_versions: dict[str, str] = {}
        self._held: set[str] = set()
        self._stored: set[str] = set()
        self._kept_if_current: set[str] = set()
        self._tables: dict[str, Made] = {}
        self._locks: dict[str, threading.Lock] = {}

    def raw(self, feed: str) -> DataFrame:
        """Read a raw feed and validate that it has the expected string columns."""

        def read() -> DataFrame:
            self._note(feed_basename(feed))
            return read_feed(self.spark, self.source_dir, feed)

        return validate_feed_schema(self.resolve(f"raw_{feed}", read), feed)

    def named(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Return tables keyed by name. They are built concurrently, each waiting only for its own dependencies."""
        return run_concurrently(self.spark, lambda name: getattr(self, name), names)

    def given(self, **tables: DataFrame) -> Self:
        """Override the named tables or ``raw_`` feeds with these DataFrames, which should be cheap to read."""
        self._held.update(tables)
        self._tables.update({name: Made(df, {}) for name, df in tables.items()})
        return self

    def hold(self, *names: str) -> Self:
        """Materialize tables in the scratch directory for reuse by several downstream steps.

        When the source has only raw feeds, they are computed eagerly and concurrently. When it has an
        earlier build, which may make them unnecessary, each is computed on first access.
        """
        self._mark(self._held, names)
        if not any(
            isinstance(getattr(type(self), entry, None), property)
            for entry in self._source_entries
        ):
            self.named(names)
        return self

    def store(self, *names: str) -> Self:
        """Write tables to the output directory, overwriting existing rows, and publish them."""
        self.output_dir = self.output_dir or scratch_dir(self.spark, "tables")
        self._mark(self._stored, names)
        self.named(names)
        return self.publish(*names)

    def update(self, *names: str) -> Self:
        """Like ``store``, but rebuild only the tables that are missing or stale."""
        self._kept_if_current.update(names)
        return self.store(*names)

    def publish(self, *names: str) -> Self:
        """Register tables as temporary views under their names, replacing existing views."""
        for name in names:
            getattr(self, name).createOrReplaceTempView(name)
        return self

    def is_kept(self, name: str) -> bool:
        """Return whether a table is persisted, i.e. read from files rather than recomputed for each consumer."""
        return (
            name in self._held or name in self._stored or name in self._source_entries
        )

    def is_ready(self, name: str) -> bool:
        """Return whether a persisted table is already resolved, so using it requires no recomputation."""
        return self.is_kept(name) and name in self._tables

    def stored_table(self, name: str) -> StoredTable | None:
        """Return the ``StoredTable`` backing a table, if any, for callers that read only some of its files."""
        getattr(self, name)
        return self._tables[name].stored

    def resolve(self, name: str, define: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, building it on first access. Other threads that need it block until it is built."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._tables:
                self._tables[name] = self._make(name, define)
            tracked_table = self._tables[name]
        _inputs_read.get({}).update(tracked_table.inputs)
        return tracked_table.rows

    def version(self, name: str) -> str | None:
        """Return the current version of a stored table or raw file, or ``None`` if it is not in a known directory."""
        if name in self._stored:
            getattr(self, name)
            return self._tables[name].inputs[name]
        if name in self._source_entries and name not in self._source_versions:
            if name.endswith(".parquet"):
                self._source_versions[name] = self._source.summary(name)
            else:
                self._source_versions[name] = (
                    StoredTable(self.spark, self.source_dir, name).current().version
                )
        return self._source_versions.get(name) or None

    def changed_inputs(self, input_versions: Mapping[str, str]) -> list[str]:
        """Return the names of inputs whose current version differs from the recorded one."""
        return [
            name
            for name, version in input_versions.items()
            if self.version(name) not in (version, None)
        ]

    def _note(self, name: str) -> None:
        """Record a non-table input in the lineage of the table being defined."""
        _inputs_read.get({})[name] = self.version(name)

    def _untraced(self, name: str) -> DataFrame:
        """Return a table without adding it to the lineage of the table being defined. Use only for optimizations."""
        return track_lineage(lambda: getattr(self, name)).rows

    def _mark(self, marked_tables: set[str], names: Sequence[str]) -> None:
        marked_tables.update(names)
        for name in names:
            self._tables.pop(name, None)

    def _make(self, name: str, define: Callable[[], DataFrame]) -> Made:
        if name in self._stored:
            target = StoredTable(self.spark, self.output_dir, name)
            commit = target.current()
            reusable = (
                commit.paths
                if name in self._kept_if_current
                else self.run_id and commit.labels == [self.run_id]
            )
            if not reusable or self.changed_inputs(commit.made_from):
                df, inputs, _ = track_lineage(define)
                target.replace(
                    df, self.run_id, by_day=self.DAY_FOLDERS.get(name), made_from=inputs
                )
            return _read_stored_table(name, target)
        changed = []
        if (
            name in self._source_entries
            and (
                source_table := StoredTable(self.spark, self.source_dir, name)
            ).exists()
        ):
            if not (changed := self.changed_inputs(source_table.current().made_from)):
                return _read_stored_table(name, source_table)
        try:
            df, inputs, _ = track_lineage(define)
        except AnalysisException as error:
            if changed and error.getCondition() == "PATH_NOT_FOUND":
                raise StaleTableError(
                    f"{name} was built with another {', '.join(changed)}; rebuild it"
                ) from error
            raise
        return Made(materialize(df, name) if name in self._held else df, inputs)


def _read_stored_table(name: str, stored_table: StoredTable) -> Made:
    commit = stored_table.current()
    return Made(
        stored_table.read(commit.paths),
        {**commit.made_from, name: commit.version},
        stored_table,
    )
