"""Write CSV extracts and load them losslessly into raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from stockwarden.operators.frames import union_all
from stockwarden.plans.concurrency import run_concurrently
from stockwarden.session import settings
from stockwarden.sources.feeds import FEEDS, feed_schema
from stockwarden.sources.tables import StoredTable

# Comma-delimited UTF-8 with a header. Quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(raw_df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write a feed as CSV files to a new directory. Nulls are written as empty fields.

    Uncompressed files (``compression="none"``) take about ten times the space of the stored table.
    Compression does not reduce read parallelism, since the reader never splits a file.
    """
    writer = raw_df.write.options(**_CSV_OPTIONS, quoteAll=True).option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.csv(path, compression=compression)


def read_extract(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a feed's CSV files, optionally compressed, as string columns with ``''`` for empty fields.

    The job fails if a header does not match the feed schema or a row has the wrong number of fields.
    Values may span lines, so each file is read by a single task; split large feeds into many files.
    """
    reader = spark.read.schema(feed_schema(feed)).options(**_CSV_OPTIONS)
    return reader.csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).fillna("")


def load_extracts(
    spark: SparkSession, extract_dir: str, output_dir: str, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Load ``<extract_dir>/<feed>`` into the stored table ``raw_<feed>``, overwriting existing rows.

    ``output_dir`` can then be used as the source directory of any job. Returns the ``column_profile``
    of the stored tables for reconciliation against the sender's control totals.
    """

    def load_feed(feed: str) -> DataFrame:
        table = StoredTable(spark, output_dir, f"raw_{feed}")
        table.replace(read_extract(spark, f"{extract_dir}/{feed}", feed))
        return table.read()

    # Spark ignores case when validating headers against the schema unless the session is case-sensitive.
    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        return column_profile(run_concurrently(spark, load_feed, feeds))


def column_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, empty values and characters per feed and column. All counts are 0 for an empty feed."""
    return union_all(_profile_feed(feed, raw_df) for feed, raw_df in feeds.items())


def _profile_feed(feed: str, raw_df: DataFrame) -> DataFrame:
    totals_sql = ", ".join(
        f"""struct('{name}' AS column_name, count(*) AS row_count, count_if({name} = '') AS empty_count,
                   coalesce(sum(length({name})), 0) AS total_chars)"""
        for name in raw_df.columns
    )
    return raw_df.selectExpr(f"array({totals_sql}) AS totals").select(
        lit(feed).alias("feed"), inline("totals")
    )
