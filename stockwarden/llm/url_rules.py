"""URL parsing and explicit allow/block rules for hosts and paths."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct, when

from stockwarden.llm.corpus import with_struct_fields
from stockwarden.llm.text import ascii_lower

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def parse_urls(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``. Both are empty if the URL is null or lacks ``://``."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return with_struct_fields(
        pages, struct(ascii_lower(host).alias("host"), path.alias("path"))
    )


def longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path``, with its ``verdict``. Block rules win ties."""
    host, path = col("host"), col("path")
    candidates = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )
