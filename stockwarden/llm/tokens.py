"""Tokenize documents and split their token IDs into pieces that fit a training sequence."""

import json
import re
from collections.abc import Iterator, Sequence
from pathlib import Path
from struct import pack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from stockwarden.llm.text import iter_word_chunks

ID_BYTES = 4

_REMEMBERED_WORDS = 800_000
_MAX_CACHED_WORD_BYTES = 48
_DOCUMENTS_PER_BATCH = 1000

# Nearly all words are Latin letters with optional trailing punctuation, which can be normalised per character.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")

# Per-word encoding is enabled only if it matches whole-text encoding on this sample.
_PROBE_TEXT = " The quick  brown\tfox's 12 cafés,\n\n(don't) stop . Größe!! camelCase, antidisestablishmentarianism "


class WordTokenCache(dict):
    """Bounded, lazily populated cache that maps words to packed token IDs.

    Most tokenization time is spent on repeated words. If the tokenizer discards whitespace, a text can be
    encoded by concatenating the IDs of its words. Other tokenizers bypass the cache and encode the full text.
    """

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._spellings = {
            code: self._spelling(chr(code))
            for code in range(256)
            if _PLAIN_WORD.match(chr(code))
        }
        added_tokens = [
            token["content"] for token in json.loads(definition)["added_tokens"]
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        self._by_word = self._whole(probe) == b"".join(map(self._word, probe.split()))

    def encode(self, text: bytes) -> bytes:
        """Encode text as packed little-endian uint32 token IDs, without adding special tokens."""
        if not self._by_word:
            return self._whole(text.decode(errors="replace"))
        return b"".join(
            b"".join(map(self.__getitem__, words)) for words in iter_word_chunks(text)
        )

    def __missing__(self, word: bytes) -> bytes:
        ids = self._word(word.decode(errors="replace"))
        if len(self) >= _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(_REMEMBERED_WORDS // 4):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """Encode one word. Plain words skip the normalizer and pre-tokenizer, which are much slower than the model."""
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            return self._whole(word)
        letters, punctuation = match.groups()
        if punctuation:
            return self[letters.encode()] + self[punctuation.encode()]
        return _pack_ids(
            [
                token.id
                for token in self._model.tokenize(letters.translate(self._spellings))
            ]
        )

    def _spelling(self, letter: str) -> str:
        """Return a letter after normalisation and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece``, ``start`` offset, ``length`` and packed ``ids``.

    ``eos_id`` is appended to every document, so null or empty text yields a single one-token piece. Only
    documents longer than ``max_tokens`` are split. Rows with duplicate or null IDs are still tokenized,
    and other columns are ignored. ``tokenizer_file`` uses the ``tokenizers`` library format and only
    needs to exist on the driver.
    """
    # Python workers reuse broadcast values across tasks, so a word cache stored in one is reused too.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    packed_eos = _pack_ids([eos_id])
    piece_bytes = max_tokens * ID_BYTES
    piece_fields = {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "memo" not in broadcast.value:
            broadcast.value["memo"] = WordTokenCache(broadcast.value["definition"])
        token_cache = broadcast.value["memo"]
        for batch in batches:
            for offset in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                row_indices, pieces = [], []
                for row_index, text in enumerate(
                    batch["text"].slice(offset, _DOCUMENTS_PER_BATCH).to_pylist(),
                    offset,
                ):
                    ids = token_cache.encode(text) + packed_eos
                    for piece_index, start in enumerate(
                        range(0, len(ids), piece_bytes)
                    ):
                        piece_ids = ids[start : start + piece_bytes]
                        row_indices.append(row_index)
                        pieces.append(
                            (
                                piece_index,
                                piece_index * max_tokens,
                                len(piece_ids) // ID_BYTES,
                                piece_ids,
                            )
                        )
                output_batch = pa.RecordBatch.from_struct_array(
                    pa.array(pieces, pa.struct(piece_fields))
                )
                yield output_batch.add_column(
                    0, "doc_id", batch["doc_id"].take(row_indices)
                )

    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
