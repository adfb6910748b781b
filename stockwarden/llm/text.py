"""Word splitting and lowercasing, consistent between Spark expressions and byte strings in tasks."""

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import char_length, lower, octet_length, translate, when

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
_WHITESPACE = re.compile(rb"\s")
_CHUNK_BYTES = 1 << 18


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == char_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words of a text in consecutive chunks of bounded size, to avoid splitting a large text all at once."""
    start = 0
    while start < len(text):
        delimiter = _WHITESPACE.search(text, start + _CHUNK_BYTES)
        end = delimiter.end() if delimiter else len(text)
        yield text[start:end].split()
        start = end
