"""Flag invalid rows with the first validation rule they fail, instead of dropping them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Maps each exception reason to the SQL condition that triggers it, in evaluation order.
Rules = Mapping[str, str]


def absent(column: str) -> str:
    """Return a SQL predicate that checks whether a column is null."""
    return f"{column} IS NULL"


def blank(column: str) -> str:
    """Return a SQL predicate that checks whether a string column is null or empty."""
    return f"({column} IS NULL OR {column} = '')"


def quarantine(
    df: DataFrame, rules: Rules, valid: str = "exception_reason IS NULL"
) -> DataFrame:
    """Add ``is_valid_record`` and ``exception_reason``. A rule passes if its condition evaluates to null.

    The reason is wrapped in a single-element ``explode`` to block predicate pushdown. Otherwise, filters
    on it would be pushed below the type conversions and reparse every field for each rule.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    flagged = df.selectExpr(
        "*", f"explode(array(CASE {when_clauses} END)) AS exception_reason"
    )
    return flagged.selectExpr(
        *df.columns, f"{valid} AS is_valid_record", "exception_reason"
    )


def valid_rows(clean_df: DataFrame) -> DataFrame:
    """Return the rows of a clean table that are valid for reporting."""
    return clean_df.filter("is_valid_record")


def quarantined_rows(clean_df: DataFrame) -> DataFrame:
    """Return the rows of a clean table that failed validation."""
    return clean_df.filter("NOT is_valid_record")
