"""Field types for raw feeds, with the rules for parsing each into a typed value."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stockwarden.functions import numbers, text, timestamps

_FAST_PATH_INTEGER = r"-?\d++"
_FAST_PATH_DECIMAL = r"\d++\.?\d*+"
_FAST_PATH_TIMESTAMP = r"[12]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"


@dataclass(frozen=True)
class FieldType:
    """Rules for parsing raw text as ``sql_type``: ``prepare`` cleans the text and ``convert`` parses the result.

    ``usual`` is an optional fast-path regex for values where a plain cast gives the same result. Nearly
    all numbers and timestamps match it and cost one regex check; only the rest go through both steps.
    """

    sql_type: str
    convert: Callable[[str], str]
    prepare: Callable[[str], str] = text.normalised
    usual: str | None = None

    def sql(self, column: str) -> str:
        """Return a SQL expression that parses a raw column, yielding null for unparseable text."""
        if self.sql_type == "string":
            parse_expr = self.convert(self.prepare(column))
        else:
            # Parsers try many formats, so bind the cleaned text once instead of recomputing it for each.
            parse_expr = text.let("tidy", self.prepare(column), self.convert("tidy"))
        if self.usual is None:
            return parse_expr
        return f"IF({text.full_match(column, self.usual)}, try_cast({column} AS {self.sql_type}), {parse_expr})"

    def read(self, column: str) -> Column:
        """Return the parsing expression for the named column as a ``Column``."""
        return expr(self.sql(f"`{column}`"))


TEXT = FieldType("string", text.unchanged)
IDENTIFIER = FieldType("string", text.null_if_placeholder)
NOTE = FieldType("string", text.null_if_empty)
DOCUMENT_NUMBER = FieldType("string", text.null_if_empty_or_placeholder, text.stripped)
VERBATIM = FieldType("string", text.unchanged, text.unchanged)
BATCH = FieldType("string", text.batch_prefix, text.unchanged)
BOOLEAN = FieldType("boolean", text.boolean, usual="True|False")

INTEGER = FieldType("bigint", numbers.integer, text.stripped, _FAST_PATH_INTEGER)
DECIMAL = FieldType(
    numbers.DECIMAL_TYPE, numbers.decimal, text.stripped, _FAST_PATH_DECIMAL
)
MONEY = FieldType(
    numbers.DECIMAL_TYPE, numbers.decimal, numbers.plain_amount, _FAST_PATH_DECIMAL
)
GROUPED_MONEY = FieldType(
    numbers.DECIMAL_TYPE, numbers.decimal, numbers.grouped_amount, _FAST_PATH_DECIMAL
)

TIME = FieldType("timestamp", timestamps.day_first, usual=_FAST_PATH_TIMESTAMP)
MONTH_FIRST_TIME = FieldType(
    "timestamp", timestamps.month_first, usual=_FAST_PATH_TIMESTAMP
)
LOCAL_TIME = FieldType(
    "timestamp_ntz", timestamps.local_time, usual=_FAST_PATH_TIMESTAMP
)
UNIX_TIME = FieldType("timestamp", timestamps.unix_seconds, text.stripped)
