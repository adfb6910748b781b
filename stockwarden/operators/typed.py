"""Parse a raw feed's string columns into typed columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stockwarden.functions.fields import FieldType

Fields = Mapping[str, FieldType]


def cast_columns(raw_df: DataFrame, fields: Fields) -> DataFrame:
    """Select one typed column per field, in order, parsed from ``<name>_raw`` if present or ``<name>`` otherwise.

    No rows are dropped; unparseable values become null. Also supports streaming DataFrames.
    """
    return raw_df.selectExpr(
        *(
            f"{field_type.sql(_source(raw_df, name))} AS {name}"
            for name, field_type in fields.items()
        )
    )


def with_parsed_columns(df: DataFrame, source_col: str, fields: Fields) -> DataFrame:
    """Add one typed column per field, each parsed from the string column ``source_col``."""
    return df.withColumns(
        {name: field_type.read(source_col) for name, field_type in fields.items()}
    )


def fail_on_unparseable(raw_df: DataFrame, fields: Fields) -> DataFrame:
    """Return the same rows with a lazy check that fails the job if any field has an unparseable value.

    The check is a filter so that it also runs for jobs that never select these fields.
    """
    for name, field_type in fields.items():
        source_col = _source(raw_df, name)
        raw_df = raw_df.filter(
            f"""CASE WHEN {source_col} IS NULL OR {field_type.sql(source_col)} IS NOT NULL
            THEN true ELSE raise_error(concat('Unreadable {name}: "', {source_col}, '"')) END"""
        )
    return raw_df


def _source(raw_df: DataFrame, name: str) -> str:
    return f"{name}_raw" if f"{name}_raw" in raw_df.columns else name
