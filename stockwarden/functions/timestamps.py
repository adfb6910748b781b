"""SQL expressions that parse timestamps from strings in mixed formats.

All of them expect normalised text and a UTC session time zone, and return null for unparseable input.
Each format is matched by regex before casting: Spark's cast alone would parse the spreadsheet
serial date ``45716`` as a year, and a failed cast is far more expensive than a failed match.
"""

from stockwarden.functions.numbers import decimal, integer
from stockwarden.functions.text import let, full_match

SECONDS_PER_DAY = 86_400

# Unix seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_VALID_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
# Integers treated as Unix seconds in month-first feeds (2001 to 2033).
_RECENT_EPOCH_RANGE = (1_000_000_000, 2_000_000_000)
# Numbers treated as spreadsheet serial dates (1982 to 2064), and the serial date of 1970-01-01.
_SPREADSHEET_SERIAL_RANGE = (30_000, 60_000)
_SPREADSHEET_UNIX_EPOCH = 25_569

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d?-\d\d?"
_ISO_TIME = r"[ T]\d\d?:\d\d?:\d\d?(?:\.\d{1,6})?"
_ISO_LOCAL = rf"{_ISO_DATE}(?:{_ISO_TIME})?"
_ISO_ANY_ZONE = rf"{_ISO_DATE}(?:{_ISO_TIME}(?:Z|[+-]\d\d:\d\d)?)?"
_YEAR_LAST = rf"(\d\d?)([-/])(\d\d?)\2({_YEAR})"
_TWELVE_HOUR = rf"\d\d?/\d\d?/{_YEAR} (?:0?[1-9]|1[0-2]):\d\d?:\d\d? [AP]M"
_TEN_DIGITS = r"\d{10}"


def day_first(text: str) -> str:
    """Parse a timestamp from an ISO string, a year-last date, Unix seconds or a spreadsheet serial date.

    ``05-06-2024`` is 5 June. A date falls back to month-first only if day-first parsing fails and
    it has a two-digit month and day, as in ``07/14/2024``.
    """
    return f"""CASE
        WHEN {full_match(text, _ISO_ANY_ZONE)} THEN {_parse_iso_timestamp(text)}
        WHEN {full_match(text, _YEAR_LAST)}
            THEN coalesce({_parse_day_month_year(text)}, IF(length({text}) = 10, {_parse_month_day_year(text)}, NULL))
        WHEN {full_match(text, _TEN_DIGITS)} THEN timestamp_seconds(try_cast({text} AS bigint))
        ELSE {_parse_spreadsheet_serial(text)} END"""


def month_first(text: str) -> str:
    """Like ``day_first``, but for US-style feeds: ``05-06-2024`` is 6 May, and AM/PM times are supported."""
    return f"""CASE
        WHEN {full_match(text, _ISO_ANY_ZONE)} THEN {_parse_iso_timestamp(text)}
        WHEN {full_match(text, _YEAR_LAST)} THEN coalesce({_parse_month_day_year(text)}, {_parse_day_month_year(text)})
        WHEN {full_match(text, _TWELVE_HOUR)} THEN try_to_timestamp({text}, 'M/d/yyyy h:m:s a')
        ELSE coalesce({unix_seconds(text, _RECENT_EPOCH_RANGE)}, {_parse_spreadsheet_serial(text)}) END"""


def local_time(text: str) -> str:
    """Parse a ``timestamp_ntz`` from an ISO string without a time zone."""
    return f"CASE WHEN {full_match(text, _ISO_LOCAL)} THEN try_cast({text} AS timestamp_ntz) END"


def unix_seconds(text: str, bounds: tuple[int, int] = _VALID_EPOCH_RANGE) -> str:
    """Parse a timestamp from integer Unix seconds. The ``bounds`` check rejects epoch milliseconds."""
    return f"timestamp_seconds({_null_if_out_of_range(integer(text), bounds)})"


def _null_if_out_of_range(
    value: str, bounds: tuple[int, int], sql_func: str = ""
) -> str:
    """Return the value if it is within bounds, else null. If given, ``sql_func`` is applied for the check only."""
    low, high = bounds
    return let(
        "found",
        value,
        f"IF({sql_func}(found) >= {low} AND {sql_func}(found) <= {high}, found, NULL)",
    )


def _parse_iso_timestamp(text: str) -> str:
    return _null_if_out_of_range(
        f"try_cast({text} AS timestamp)", _VALID_EPOCH_RANGE, "unix_seconds"
    )


def _parse_day_month_year(text: str) -> str:
    return f"try_cast(regexp_replace({text}, r'{_YEAR_LAST}', '$4-$3-$1') AS timestamp)"


def _parse_month_day_year(text: str) -> str:
    return f"try_cast(regexp_replace({text}, r'{_YEAR_LAST}', '$4-$1-$3') AS timestamp)"


def _parse_spreadsheet_serial(text: str) -> str:
    serial_date = _null_if_out_of_range(
        decimal(text, "decimal(30,24)"), _SPREADSHEET_SERIAL_RANGE
    )
    return f"timestamp_seconds(round(({serial_date} - {_SPREADSHEET_UNIX_EPOCH}) * {SECONDS_PER_DAY}))"
