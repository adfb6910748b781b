"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much text.

All rules are evaluated per row with SQL functions, so no shuffle is needed.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stockwarden.functions.text import let
from stockwarden.llm.corpus import with_struct_fields

# Whitespace characters, other than space, that separate words within a line.
_OTHER_WHITESPACE = "\t\v\f\r"
# Markup characters, which are rare in prose.
_SYMBOL = r"[#*$%&|<>]"
# Terminal punctuation with any closing quotes or brackets; some scripts need no trailing space.
_SENTENCE_END = r"[.!?…؟।][\x22\x27)\]»”’]*+(?:\s|\z)|[。！？]"
# Separator between menu or breadcrumb items.
_MENU_SEPARATOR = r"\s[|>»›•·](?=\s|\z)"

# A line consisting only of one of these link captions is classified as navigation.
NAVIGATION_CAPTIONS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)

# A short line containing any of these phrases is classified as boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    Attributes:
        min_words: documents with fewer words are rejected.
        max_repeat_percent: documents with a higher percentage of their words in repeated trigrams are rejected.
        max_lost_share: maximum fraction of a document's word characters that line filtering may remove.
        max_mark_share: maximum fraction of a line's characters that may be punctuation or symbols.
        free_marks: number of punctuation marks or symbols allowed regardless of line length.
        max_menu_item_chars: maximum average item length for a line of three or more items to count as a menu.
        max_notice_chars: maximum length of lines that are checked for captions and boilerplate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    max_mark_share: float = 0.18
    free_marks: int = 8
    max_menu_item_chars: int = 30
    max_notice_chars: int = 200
    navigation_captions: tuple[str, ...] = NAVIGATION_CAPTIONS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to each document.

    Metrics are computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, and ``base_failed`` for text that is too short or repetitive.
    Removed lines are counted under the first rule they violate, as ``navigation_lines``,
    ``boilerplate_lines`` or ``punctuation_lines``, and ``lost_share`` is their fraction of the word
    characters. Blank lines are always kept, so text with no violations is returned unchanged.

    Null or empty text has no words and is rejected. Rows are evaluated independently, so duplicates
    are preserved. Other columns pass through unless they share a name with an output column.
    """
    lines = f"transform(split(coalesce(text, ''), chr(10)), line -> {_evaluate_line(rules)})"
    metrics = let(
        "lines", lines, let("words", "flatten(lines.words)", _document_metrics())
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    return with_struct_fields(docs, expr(metrics)).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("lost_share") <= rules.max_lost_share),
        }
    )


def _evaluate_line(rules: QualityRules) -> str:
    """Build SQL for a struct of ``line``, ``words``, ``word_chars`` and ``fault`` (the violated rule, or null)."""
    is_short = f"chars <= {rules.max_notice_chars:d}"
    is_menu = let(
        "items",
        f"regexp_count(line, r'{_MENU_SEPARATOR}') + 1L",
        f"items >= 3 AND chars <= items * {rules.max_menu_item_chars:d}",
    )
    is_caption = rf"line RLIKE r'(?i)^[\s\p{{Punct}}]*+{_phrases_to_regex(rules.navigation_captions)}[\s\p{{Punct}}]*+\z'"
    is_boilerplate = f"line RLIKE r'(?i){_phrases_to_regex(rules.boilerplate_phrases)}'"
    punct_count = r"regexp_count(line, r'[\p{P}\p{S}]')"
    word_chars = "chars - (size(parts) - 1)"
    violation = f"""CASE WHEN {word_chars} = 0 THEN NULL
        WHEN {is_menu} OR {is_short} AND {is_caption} THEN 'navigation'
        WHEN {is_short} AND {is_boilerplate} THEN 'boilerplate'
        WHEN NOT (endswith(line, '.') OR line RLIKE r'{_SENTENCE_END}') THEN 'punctuation'
        WHEN {punct_count} > greatest({rules.free_marks:d}, {rules.max_mark_share}D * chars) THEN 'punctuation' END"""
    fields = f"'line', line, 'words', array_remove(parts, ''), 'word_chars', {word_chars}, 'fault', {violation}"
    return let(
        "parts",
        _split_on_whitespace("line"),
        let("chars", "length(line)", f"named_struct({fields})"),
    )


def _split_on_whitespace(line: str) -> str:
    """Build SQL to split a line on each whitespace character, keeping empty parts. Much cheaper than matching words."""
    for char in _OTHER_WHITESPACE:
        line = f"replace({line}, chr({ord(char)}), ' ')"
    return f"split({line}, ' ')"


def _document_metrics() -> str:
    """Build SQL for a struct of document metrics and cleaned text, from the evaluated ``lines`` and all ``words``."""
    non_blank_lines = "filter(lines, judged -> size(judged.words) > 0).line"
    removed_chars = _array_sum(
        "filter(lines, judged -> judged.fault IS NOT NULL).word_chars"
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "word_chars",
        "n_symbols": f"regexp_count(coalesce(text, ''), r'{_SYMBOL}')",
        "n_dup_lines": let(
            "worded", non_blank_lines, "size(worded) - size(array_distinct(worded))"
        ),
        "n_repeat_words": _count_repeated_trigram_words(),
        **{
            f"{violation}_lines": f"size(filter(lines, judged -> judged.fault <=> '{violation}'))"
            for violation in ("navigation", "boilerplate", "punctuation")
        },
    }
    fields = [
        *(f"bigint({count}) AS {name}" for name, count in counts.items()),
        f"{removed_chars} / greatest(word_chars, 1) AS lost_share",
        "array_join(filter(lines, judged -> judged.fault IS NULL).line, chr(10)) AS clean_text",
    ]
    return let(
        "word_chars", _array_sum("lines.word_chars"), f"struct({', '.join(fields)})"
    )


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0L, (total, number) -> total + number)"


def _count_repeated_trigram_words() -> str:
    """Build SQL to count the ``words`` covered by a trigram that occurs more than once.

    Trigrams are first sorted as packed integers, with the hash in the high bits and the position in the low
    bits. The few with duplicate hashes are then sorted as text, so hash collisions do not affect the count.
    """
    hashed = """transform(slice(words, 3, size(words)),
        (third, place) -> shiftleft(xxhash64(words[place], words[place + 1], third), 32) + place)"""
    candidates = f"transform({_entries_with_duplicate_keys(hashed, 'shiftright({}, 32)')}, packed -> int(packed & 2147483647))"
    trigrams = f"""transform({candidates}, place -> named_struct(
        'spelling', concat_ws(' ', words[place], words[place + 1], words[place + 2]), 'place', place))"""
    starts = f"{_entries_with_duplicate_keys(trigrams, '{}.spelling')}.place"
    return f"size(array_distinct(flatten(transform({starts}, place -> array(place, place + 1, place + 2)))))"


def _entries_with_duplicate_keys(array_expr: str, key_format: str) -> str:
    """Build SQL to select array entries with duplicate keys. ``key_format`` is a format string for an entry's key."""
    key, prev_key, next_key = (
        key_format.format(entry)
        for entry in ("entry", "get(ranked, i - 1)", "get(ranked, i + 1)")
    )
    return let(
        "ranked",
        f"sort_array({array_expr})",
        f"filter(ranked, (entry, i) -> {key} IN ({prev_key}, {next_key}))",
    )


def _phrases_to_regex(phrases: tuple[str, ...]) -> str:
    """Build a regex that matches any of the phrases and is safe inside a quoted SQL string."""
    alternatives = "|".join(
        re.escape(phrase).replace("'", r"\x27") for phrase in phrases
    )
    return f"(?:{alternatives or '(?!)'})"
