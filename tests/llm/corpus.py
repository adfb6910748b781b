"""Documents and pages for tests. All texts, names and addresses are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

# Edge cases where implementations tend to differ on tokenization, case conversion and string length.
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "One two",
        "ONE  two\tthree",
        "a b c\x1cd\x85e f g",
    ],
    *[
        "École İ Σ ß K",
        "éCOLE İ Σ ß K",
        "é ́x",
        "nul\x00byte and 🚚🚚 中継所",
        "it's 12,5% <|endoftext|>!",
    ],
]


def random_text(seed: int, num_sentences: int = 12) -> str:
    """Generate sentences of eight random words, three sentences per line."""
    rng = random.Random(seed)
    syllables = "ta lo mi ren sur ve an the ok pel".split()

    def generate_sentence() -> str:
        return " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(8)
        ).capitalize()

    return "".join(
        generate_sentence() + (".\n" if i % 3 == 2 else ". ")
        for i in range(num_sentences)
    ).strip()


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build the named corpus table; omitted trailing columns are null."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, name: str, rows: list[tuple], clashing: str = ""
) -> DataFrame:
    """Build a corpus DataFrame, adding a string column for each space-separated name in ``clashing``."""
    extra_columns = {column: lit("stale") for column in clashing.split()}
    return (
        spark.createDataFrame(table(name, rows)).coalesce(2).withColumns(extra_columns)
    )


def write_tables(source_dir: Path, **rows: list[tuple]) -> str:
    """Write the corpus tables to a source directory; omitted tables are written empty."""
    source_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, rows.get(name, [])), source_dir / f"{name}.parquet")
    return str(source_dir)


def read_rows(source_dir: str, name: str) -> list[tuple]:
    """Read a table from a source directory as a list of tuples."""
    rows = pq.read_table(
        f"{source_dir}/{name}.parquet", columns=list(SCHEMAS[name])
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables in a source directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
