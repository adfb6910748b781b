"""SQL expressions for parsing numbers and monetary amounts. Malformed or out-of-range values yield null."""

from stockwarden.functions.text import full_match

DECIMAL_TYPE = "decimal(38,9)"

_INTEGER = r"[+-]?\d+"
_MANTISSA = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_DECIMAL = rf"{_MANTISSA}(?:[eE]{_INTEGER})?"
# Matches zero with any exponent, which the cast can treat as overflow, and large negative exponents that stall it.
_ZERO_OR_UNDERFLOW = rf"(?=[+-]?[0.]+[eE]){_DECIMAL}|{_MANTISSA}[eE]-0*[1-9]\d{{4,}}"


def integer(text: str) -> str:
    """Parse an optional sign and ASCII digits as a bigint. Values like ``12.0`` and ``12 pcs`` yield null."""
    return f"CASE WHEN {full_match(text, _INTEGER)} THEN try_cast({text} AS bigint) END"


def decimal(text: str, sql_type: str = DECIMAL_TYPE) -> str:
    """Parse an exact decimal with an optional exponent, rounding half away from zero to the type's scale."""
    return f"""CASE WHEN {full_match(text, _ZERO_OR_UNDERFLOW)} THEN CAST(0 AS {sql_type})
        WHEN {full_match(text, _DECIMAL)} THEN try_cast({text} AS {sql_type}) END"""


def _strip_non_numeric(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9.,-]+', '')"


def plain_amount(text: str) -> str:
    """Strip currency symbols and codes from an amount and replace every comma with a decimal point.

    ``50,00 SEK`` becomes ``50.00``. ``1,499.00`` ends up with two decimal points and cannot be parsed.
    """
    return f"replace({_strip_non_numeric(text)}, ',', '.')"


def grouped_amount(text: str) -> str:
    """Normalise an amount in US or European notation, removing the currency and thousands separators.

    The last period or comma is the decimal separator, unless the same character also appears earlier.
    """
    amount = _strip_non_numeric(text)
    last_separator_repeats = rf"{amount} RLIKE r'(?:\.[^.]*+\.|,[^,]*+,)[^.,]*+\z'"
    return f"""CASE WHEN {last_separator_repeats} THEN translate({amount}, '.,', '')
        ELSE replace(regexp_replace({amount}, '[.,](?=[^.,]*+[.,])', ''), ',', '.') END"""
