"""Licence detection over full texts, with fuzzy matching that tolerates inserted, deleted or substituted words.

Each text is scanned in a single pass through a suffix automaton built from all templates. Sufficiently
long matches are chained into spans in template order. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from stockwarden.llm.corpus import apply_text_udf, with_struct_fields
from stockwarden.llm.license_templates import NOTICES, PHRASES, Template
from stockwarden.llm.suffix_automaton import Match, SuffixAutomaton
from stockwarden.llm.text import iter_word_chunks

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code >= 128 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

_RESULT_SCHEMA = """n_words bigint, score double,
    spans array<struct<label: string, phrase: boolean, first_word: bigint, end_word: bigint, coverage: double>>"""


class Span(NamedTuple):
    """A matched word range [``first_word``, ``end_word``) and the fraction of the template it covers."""

    label: str
    phrase: bool
    first_word: int
    end_word: int
    coverage: float


class _MatchChain(NamedTuple):
    covered: int
    first_word: int
    end_word: int
    end_offset: int


class LicenseScanner:
    """Scans text against a precompiled set of licence templates.

    Args:
        templates: templates to search for; those that contain no words are ignored.
        min_match: minimum match length in words; shorter matches are treated as noise unless they cover a whole template.
        max_gap: maximum number of words between two chained matches, in both the text and the template.
        min_coverage: minimum fraction of a template's words that a span must match.
    """

    def __init__(
        self,
        templates: Sequence[Template] = (*PHRASES, *NOTICES),
        min_match: int = 3,
        max_gap: int = 10,
        min_coverage: float = 0.85,
    ):
        self._templates = [template for template in templates if _words(template.text)]
        sequences = [_words(template.text) for template in self._templates]
        self._sizes = [len(words) for words in sequences]
        self._least = [
            size if t.phrase else min(size, min_match)
            for t, size in zip(self._templates, self._sizes)
        ]
        self._automaton = SuffixAutomaton(sequences)
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan(self, text: bytes) -> tuple[int, float, list[Span]]:
        """Return the word count, the maximum coverage of any template, and the spans sorted by start position."""
        word_counts = []

        def track_word_count(chunk: list[bytes]) -> list[bytes]:
            word_counts.append(len(chunk))
            return chunk

        words = chain.from_iterable(
            map(
                track_word_count, iter_word_chunks(text.translate(_NORMALIZATION_TABLE))
            )
        )
        matches_by_template = defaultdict(list)
        for match in self._automaton.maximal_matches(
            words, min(self._least, default=1)
        ):
            if match.length >= self._least[match.sequence]:
                matches_by_template[match.sequence].append(match)

        phrases, notices = [], []
        for template_idx, matches in matches_by_template.items():
            label, _, is_phrase = self._templates[template_idx]
            if is_phrase:
                phrases += [
                    Span(label, True, match.start, match.start + match.length, 1.0)
                    for match in matches
                ]
                continue
            for covered, start, end, _ in self._chains(matches):
                notices.append(
                    (
                        covered,
                        Span(
                            label,
                            False,
                            start,
                            end,
                            covered / self._sizes[template_idx],
                        ),
                    )
                )
        score = (
            1.0 if phrases else max((span.coverage for _, span in notices), default=0.0)
        )
        spans = [*phrases, *self._best_notices(notices, sum(word_counts))]
        return (
            sum(word_counts),
            score,
            sorted(spans, key=lambda span: (span.first_word, span)),
        )

    def _chains(self, matches: list[Match]) -> Iterator[_MatchChain]:
        """For each match of a single template, yield the highest-coverage chain that ends at that match."""
        active_chains: list[_MatchChain] = []
        for start, length, _, offset in matches:
            active_chains = [
                prev for prev in active_chains if start - prev.end_word <= self._max_gap
            ]
            best = _MatchChain(length, start, start + length, offset + length)
            for prev in active_chains:
                added_words = length - max(
                    prev.end_word - start, prev.end_offset - offset, 0
                )
                if added_words > 0 and offset - prev.end_offset <= self._max_gap:
                    best = max(
                        best,
                        best._replace(
                            covered=prev.covered + added_words,
                            first_word=prev.first_word,
                        ),
                    )
            active_chains.append(best)
            yield best

    def _best_notices(
        self, notices: list[tuple[int, Span]], n_words: int
    ) -> Iterator[Span]:
        """Yield non-overlapping spans that meet the minimum coverage.

        Related licences share text, so overlaps are resolved in favour of the span with the most matched words.
        """
        occupied = bytearray(n_words)
        for _, span in sorted(
            notices, key=lambda notice: (-notice[0], -notice[1].coverage, notice[1])
        ):
            if span.coverage >= self._min_coverage and not any(
                occupied[span.first_word : span.end_word]
            ):
                occupied[span.first_word : span.end_word] = b"\1" * (
                    span.end_word - span.first_word
                )
                yield span


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add ``n_words``, the matched licence ``spans``, and ``score``, the maximum coverage of any template.

    Words are runs of ASCII letters, digits and any non-ASCII characters. They are ASCII-lowercased and
    indexed from 0. Null or empty text has no words, no spans and a score of 0. Rows are scanned
    independently. Other columns pass through unless their names collide with an output column.
    """
    scan = (scanner or LicenseScanner()).scan
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: [scan(text) for text in texts], "text", _RESULT_SCHEMA
        ),
    )


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()
