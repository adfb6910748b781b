"""Prediction by partial matching (PPM) with static counts, escape method C and full exclusion.

See Moffat, "Implementing the PPM Data Compression Scheme" (1990). An n-gram is a byte and its preceding
bytes packed into one integer: nine bits per byte, the last byte in the lowest bits, and 0 for padding.
Shifting an n-gram therefore gives its context, and masking gives the same byte in a lower-order context.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

SYMBOL_BITS = 9
MAX_ORDER = 6
ALPHABET_SIZE = 256

_BLOCK_BYTES = 1 << 21


class ContextTree:
    """A PPM model for one language, holding the symbol and escape code lengths of each context."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        """Build a static model from n-gram counts. ``ngrams`` must include every suffix of each n-gram."""
        self.order = order
        self._grams = pd.Index(ngrams)
        contexts, node = np.unique(ngrams >> SYMBOL_BITS, return_inverse=True)
        self._contexts = pd.Index(contexts)
        escapes = np.bincount(node, minlength=len(contexts))
        totals = np.bincount(node, counts, len(contexts)) + escapes
        self._symbol_bits = np.log2(totals[node] / counts)

        # An escape excludes the bytes seen in this context, which scales up the probability of all others in
        # the next lower-order context by the same factor. That factor is folded into the escape cost.
        depth = sum(
            (contexts >> SYMBOL_BITS * lag > 0 for lag in range(order)),
            np.zeros_like(contexts),
        )
        parent = self._contexts.get_indexer(_last(contexts, np.maximum(depth - 1, 0)))
        parent_counts = counts[
            self._grams.get_indexer(_last(ngrams, np.maximum(depth[node], 1)))
        ]
        excluded = np.where(
            depth > 0,
            np.bincount(node, parent_counts, len(contexts)) / totals[parent],
            escapes / ALPHABET_SIZE,
        )
        self._escape_bits = np.log2(
            totals / escapes * np.maximum(1 - excluded, np.finfo(float).tiny)
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, escaping to lower-order contexts until one matches."""
        bits = np.zeros(len(ngrams))
        unmatched = np.ones(len(ngrams), bool)
        for length in range(self.order + 1, 0, -1):
            candidates = np.flatnonzero(
                unmatched & (ngrams >> SYMBOL_BITS * (length - 1) > 0)
            )
            suffixes = _last(ngrams[candidates], length)
            indices = self._grams.get_indexer(suffixes)
            found = indices >= 0
            bits[candidates[found]] += self._symbol_bits[indices[found]]
            unmatched[candidates[found]] = False
            nodes = self._contexts.get_indexer(suffixes[~found] >> SYMBOL_BITS)
            bits[candidates[~found][nodes >= 0]] += self._escape_bits[nodes[nodes >= 0]]
        return bits + unmatched * np.log2(ALPHABET_SIZE)


def iter_ngram_blocks(
    texts: list[bytes], order: int
) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    """Yield the longest n-gram ending at each byte of the texts, in blocks of bounded size.

    A block concatenates text chunks and is yielded with each chunk's text index and offset in the block.
    """
    text_indices = []
    offsets = []
    chunks = []
    size = 0
    for text_index, text in enumerate(texts):
        for start in range(0, len(text), _BLOCK_BYTES):
            overlap = min(start, order)
            symbols = np.frombuffer(
                text[start - overlap : start + _BLOCK_BYTES], np.uint8
            ) + np.int64(1)
            ngrams = symbols.copy()
            for lag in range(1, order + 1):
                ngrams[lag:] |= symbols[:-lag] << SYMBOL_BITS * lag
            text_indices.append(text_index)
            offsets.append(size)
            chunks.append(ngrams[overlap:])
            size += len(ngrams) - overlap
            if size >= _BLOCK_BYTES:
                yield text_indices, offsets, np.concatenate(chunks)
                text_indices = []
                offsets = []
                chunks = []
                size = 0
    if chunks:
        yield text_indices, offsets, np.concatenate(chunks)


def _last(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    return ngrams & ((1 << SYMBOL_BITS * length) - 1)
