"""SQL expressions for parsing semi-structured JSON. Malformed input and type mismatches yield null, never an error."""

from stockwarden.functions.text import let

# Path to the JSON value within the variant returned by ``parse_json_document``.
ROOT_PATH = "$[0]"


def parse_json_document(text: str) -> str:
    """Parse text into a variant with its value at ``ROOT_PATH``; null unless the text is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array whose second element must be a sentinel. The sentinel is the hash of the text, so
    the input cannot spoof it.
    """
    sentinel = f"string(xxhash64({text}))"
    parsed_array = f"try_parse_json(concat('[', {text}, ',', {sentinel}, ']'))"
    return let(
        "pair",
        parsed_array,
        f"IF(try_variant_get(pair, '$[1]', 'string') = {sentinel}, pair, NULL)",
    )


def extract_array(variant: str, path: str) -> str:
    """Extract the array at ``path`` as ``array<variant>``, or null if the value is not an array."""
    return f"try_variant_get({variant}, '{path}', 'array<variant>')"


def extract_scalar_text(variant: str, path: str) -> str:
    """Extract the string, number or boolean at ``path`` as text. Objects, arrays and missing fields yield null."""
    text = _variant_string(variant, path)
    has_opening_bracket = f"(startswith({text}, '{{') OR startswith({text}, '['))"
    return f"IF({has_opening_bracket} AND {_variant_type(variant, path)} != 'STRING', NULL, {text})"


def extract_integer_text(variant: str, path: str) -> str:
    """Extract the string or integer at ``path`` as text.

    Numbers like ``60.0`` yield null, since casting them to string would make them look like integers.
    """
    return f"IF({_variant_type(variant, path)} IN ('BIGINT', 'STRING'), {_variant_string(variant, path)}, NULL)"


def _variant_string(variant: str, path: str) -> str:
    return f"try_variant_get({variant}, '{path}', 'string')"


def _variant_type(variant: str, path: str) -> str:
    return f"schema_of_variant(try_variant_get({variant}, '{path}'))"
