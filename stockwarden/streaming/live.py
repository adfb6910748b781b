"""Shared support for streaming jobs: query management, quarantining and deduplication."""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, expr, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from stockwarden.operators.frames import materialize, temporary_scratch
from stockwarden.session import settings
from stockwarden.sources.tables import StoredTable

# Defaults for unbounded state: an on-disk state store with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingTable:
    """A stored table and the queries that write to it. Queries resume when restarted on the same directory.

    With a trigger ``interval`` such as ``"1 minute"`` the queries run until they are stopped. Without one
    they process all available data, in as many micro-batches as needed, and terminate.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        interval: str | None = None,
    ):
        self.table = StoredTable(spark, output_dir, name, label_history=False)
        self.quarantine = StoredTable(
            spark, self.table.path, "quarantine", label_history=False
        )
        self.queries: list[StreamingQuery] = []
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def state_table(self, name: str) -> StoredTable:
        """Return an auxiliary state table stored alongside this table and its checkpoints."""
        return StoredTable(
            self.table.spark, f"{self.table.path}/state", name, label_history=False
        )

    def feed(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> Self:
        """Start a query that calls ``handler(batch, label)`` per micro-batch. A replayed batch keeps its label.

        Streams with an aggregation must specify their output ``mode``. Their batches are fully executed
        even if already committed to the table, because that is what commits the aggregation state.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"
            if mode != "append" and label in self.table.labels():
                batch.write.format("noop").mode("overwrite").save()
                return
            with temporary_scratch(self.table.spark):
                handler(batch, label)

        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**self._trigger)
        )
        spark = self.table.spark
        with settings(
            spark,
            {
                name: spark.conf.get(name, value)
                for name, value in _STATE_SETTINGS.items()
            },
        ):
            self.queries.append(
                writer.start(
                    checkpointLocation=f"{self.table.path}/checkpoints/updates"
                )
            )
        return self

    def feed_new_events(
        self,
        cleaned: DataFrame,
        condition: str,
        fields: Sequence[str],
        handler: Callable[[DataFrame, str], None],
    ) -> Self:
        """Deduplicate events across batches, pass the new ones to ``handler``, and quarantine invalid rows.

        An event consists of the SQL ``fields`` of a cleaned row that satisfies ``condition``. Events and
        invalid rows pass through a single aggregation, so each raw row is read and parsed once.

        ``dropDuplicates`` would send every duplicate of an event to one task. An aggregation combines duplicates
        before the shuffle. An event is new if its first-seen and last-seen batch times are equal.
        """
        timestamped = cleaned.filter(f"{condition} OR NOT is_valid_record").selectExpr(
            f"IF(is_valid_record, struct({', '.join(fields)}), NULL) AS event",
            "IF(is_valid_record, NULL, struct(struct(*) AS row, current_timestamp() AS arrival)) AS rejected",
            "current_timestamp() AS batch_time",
        )
        deduplicated = timestamped.groupBy("event", "rejected").agg(
            expr("min(batch_time) = max(batch_time) AS is_new"),
            count("*").alias("copies"),
        )

        def route_batch(batch: DataFrame, label: str) -> None:
            rows = materialize(batch, "batch")
            rejected = rows.filter("rejected IS NOT NULL").withColumn(
                "copy", explode(sequence(lit(1), "copies"))
            )
            self.quarantine.append(rejected.select("rejected.row.*"), label)
            handler(rows.filter("event IS NOT NULL").select("event.*"), label)

        return self.feed(deduplicated.filter("is_new"), route_batch, "update")

    def result(self) -> DataFrame:
        """Wait for the queries to terminate and read the table. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the queries."""
        for query in self.queries:
            query.stop()
